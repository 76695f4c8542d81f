"""The jobs over a folder of tables, and the pipeline from documents to tokens."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from qtlforge.llm import jobs, secrets

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SMALL = "sf0.001"


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(SMALL)}/documents.parquet").collect()}


def _digest(spans: list[tuple[int, int, int]], kinds: list[str]) -> str:
    return hashlib.sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans)).encode()).hexdigest()


def test_secret_digests_are_those_of_the_plain_patterns(spark, texts):
    name = r"(?:password|passwd|secret|token|api_?key)"
    found = {r.doc_id: r for r in jobs.secret_spans(spark, data_dir(SMALL)).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in re.finditer(rf"(?ai:{name})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert found[i].base_sha256 == _digest(spans, ["assign", "access", "hex"])
        assert [found[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_personal_data_counts(spark, texts):
    for r in jobs.personal_data_spans(spark, data_dir(SMALL)).collect():
        assert r.n_email == len(EMAIL.findall(texts[r.doc_id]))
        written = [s for s in r.spans.split(",") if s]
        assert len(written) >= r.n_email + r.n_ip + r.n_card + r.n_phone
        assert written == sorted(written, key=lambda s: int(s.split(":")[1]))


def test_quality_scores_hold_out_a_third(spark, texts):
    rows = jobs.quality_scores(spark, data_dir(SMALL)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_nearest_vectors_of_64ths(spark):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir(SMALL)}/embeddings.parquet").collect()]
    whole = {i: [int(x * 64 // 1) for x in v] for i, v in rows if v and all(x is not None and abs(x) < float("inf") for x in v)}
    expected = {}
    for q in [i for i in whole if i % 20 == 0][:10]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected[q] = [(i, -s) for s, i in scores[:20]]
    got = {q: [] for q in expected}
    for r in jobs.nearest_vectors(spark, data_dir(SMALL)).orderBy("query_id", "rank").collect():
        if r.query_id in got:
            got[r.query_id].append((r.vec_id, r.score))
    assert got == expected


def test_secrets_without_a_name_are_found(spark):
    """The tagger learns from named hexadecimal keys only.  All keys are made up for the test."""
    draw = random.Random(6)
    words = ["".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 11))) for _ in range(300)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    key = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    plain = ["2024-01-03", "23456789.00", "example.com/some/path", "4080250821787625", "mail8.example.com", "getUserName", "INTERNATIONALISATION"]
    train = [f'{line(9)} token = "{key("0123456789abcdef", 40)}" {line(9)}' for _ in range(150)]
    train += [f"{line(9)} {draw.choice(plain)} {line(9)}" for _ in range(600)]
    tagger = secrets.learn_secrets(spark.createDataFrame([(t,) for t in train], "text string"))
    hidden = [key(string.ascii_letters + (string.digits if i % 2 else ""), draw.randint(20, 40)) for i in range(100)]
    test = [f"{line(6)} {h} {line(6)}" for h in hidden] + [f"{line(6)} {p} {line(6)}" for p in plain * 15]
    found = secrets.secrets(spark.createDataFrame(list(enumerate(test)), "doc_id long, text string"), tagger).collect()
    hits = sum([test[r.doc_id][s.start : s.end] for s in r.spans] == [hidden[r.doc_id]] for r in found if r.doc_id < 100)
    wrong = sum(len(r.spans) for r in found if r.doc_id >= 100)
    assert hits >= 70 and wrong <= 2, (hits, wrong)


def test_pipeline_from_documents_to_tokens(spark, monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept, stages = [], []
    for name, stage in corpus_pipeline.STAGES:
        def watched(spark, docs, folder, name=name, stage=stage):
            kept.append(docs)
            return stage(spark, docs, folder)
        stages.append((name, watched))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens = corpus_pipeline.run(spark, data_dir(SMALL))
    documents, good, single, hidden, mixed = kept
    assert all(d.columns == documents.columns for d in kept)
    assert documents.count() > good.count() > single.count() == hidden.count() > 0
    assert single.groupBy("text").count().where("count > 1 and text like '%_ _%'").isEmpty()
    for r in hidden.collect():
        assert not EMAIL.search(r.text or "") and r.n_chars == (None if r.text is None else len(r.text))
    assert mixed.join(hidden, "doc_id", "left_anti").isEmpty()
    texts = {r.doc_id: r.text or "" for r in mixed.collect()}
    rows = tokens.collect()
    assert len(rows) == mixed.count()
    for r in rows[:200]:
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids


def test_pipeline_stages_take_documents_without_lengths(spark):
    docs = spark.createDataFrame([(1, "write to someone@example.com", "a"), (2, None, None)], "doc_id long, text string, source string")
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "")
    assert {(r.doc_id, r.text) for r in hidden.collect()} == {(1, "write to <email>"), (2, None)}
    assert hidden.columns == docs.columns
