"""From raw documents to training tokens.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables; ``run`` writes every stage's result and reads it again, so that a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtlforge.llm import bpe, mixing, ngram_join, personal_data, quality_model
from qtlforge.llm.storage import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on the labelled ones finds good."""
    model = quality_model.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.good_texts(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Every row is a document of its own, also if its doc_id is null or comes again.  The one
    with the smallest doc_id is first, and one without comes last.
    """
    order = F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.xxhash64("text").alias("text"), F.monotonically_increasing_id().alias("row")
    rows = Workspace(spark, "numbered").save(docs.withColumn("__place", F.struct(*order)))
    groups = ngram_join.ngram_join(rows, key="__place")
    first = groups.where("__place.row = component_id.row").select(F.col("__place.row").alias("__first"))
    return rows.join(first, F.col("__place.row") == F.col("__first"), "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the kind of each piece of personal data in its place."""
    hidden = personal_data.without_personal_data(docs, personal_data.learn_spans(docs))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source in part, once or twice, as its weight asks."""
    return mixing.repeated(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, for training."""
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encoded(docs, vocabulary)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result has a row for each text to train on."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
