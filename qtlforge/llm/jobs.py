"""The corpus operators over a folder of tables, one job for each.

Each job takes the session and the folder, covers its whole table and returns one
row for each of its rows, in a form that is easy to compare between runs: counts and
digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtlforge.llm import bpe, host_rules, mixing, ngram_join, personal_data, quality_model, repeated_text, secrets, spans, tree_bpe, vector_search, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans written out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs, personal_data.learn_spans(docs))
    return found.select(
        "doc_id",
        *(spans.number_of("spans", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(spans.written(spans.base_only("spans")), 256).alias("base_sha256"),
        spans.written("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mixing.mixed(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first document of its group of near copies."""
    return ngram_join.ngram_join(_table(spark, folder, "documents"))


def held_out() -> F.Column:
    """Whether a document's labels are kept from training, to measure the model on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; labels of a third are never trained on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    scores = quality_model.scored(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of their text.

    ``vocabulary`` is the path of a tokenizer file; by default the word-level one in
    the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded(_table(spark, folder, "documents"), bpe.Vocabulary.read(path), with_ids=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others.

    Components are first rounded down to 64ths, which makes the scores whole numbers.
    """
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64)).cast("double"))
    found = vector_search.top_inner_products(rows.withColumn("embedding", whole), F.col("vec_id") % 20 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that came earlier."""
    return repeated_text.without_repeats(_table(spark, folder, "documents"))


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, by its source's record."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return host_rules.judged(_table(spark, folder, "documents")).select(*columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans written out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.secrets(docs, secrets.learn_secrets(docs))
    return found.select(
        "doc_id",
        *(spans.number_of("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans.written(spans.base_only("spans")), 256).alias("base_sha256"),
        spans.written("spans").alias("spans"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all, scaled to variance 1.

    Components of the vectors are first rounded down to 64ths and moved by a constant.
    """
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    finite = rows.where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    whole = finite.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector"))
    return whitening.whitened(whole).withColumn("deviation", F.col("deviation").try_cast("long"))


def byte_token_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Byte-level token counts of every document, with digests of its tokens and of what they decode to.

    ``ranks`` is the path of a rank file; by default the one for many languages in the
    folder that TOKENIZER_DIR names.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tree_bpe.encoded(_table(spark, folder, "documents"), tree_bpe.Ranks.read(path), with_ids=False)
