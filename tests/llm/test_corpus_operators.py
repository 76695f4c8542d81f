"""Each corpus operator against a plain version of itself, on small rows with odd ones.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from qtlforge.llm import bpe, host_rules, mixing, ngram_join, personal_data, prefix_trie, quality_model, repeated_text, secrets, spans, tree_bpe, url_lists, vector_search, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long, row string, key string, score double, host string, spans string"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(60)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    shared = line(40)
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", line(3000), "a" * 30_000, "la " * 500]
    for _ in range(12):
        base = draw.choices(words, k=60)
        texts += [" ".join(base), " ".join(base)]
        for k in (1, 3, 8):
            near = list(base)
            for i in draw.sample(range(60), k):
                near[i] = "new"
            texts.append(" ".join(near))
        texts.append(f"{line(20)} {shared}\n{line(9)}")
    return texts


TEXTS = _texts()
ODD = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y", 0.5, "z", None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with extra columns that share names with the operators' own."""
    return spark.createDataFrame(ODD, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, none):
    sets = [_shingles(t) for t in TEXTS]
    first = list(range(len(sets)))
    for _ in sets:  # the smallest number spreads over the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    first[i] = min(first[i], first[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_join(docs).collect()}
    assert got == {i: (len(s), first[i]) for i, s in enumerate(sets)}
    assert ngram_join.ngram_join(none).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (1, text("d")), (3, text("e")), (2, text("e") + " end"), (None, text("e")), (4, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e") + " end"), (4, None), (None, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected))


def test_many_near_copies_are_one_component(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ENTRY", 0.5)  # so that rounds of linking run
    draw = random.Random(1)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(80):
        words = list(base)
        words[draw.randrange(100)] = f"x{i}"
        rows.append((i, " ".join(words)))
    got = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def _without_repeats(texts: list[str | None]) -> dict:
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
        expected[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_passages(docs, none):
    got = {r[0]: tuple(r)[1:] for r in repeated_text.without_repeats(docs).collect()}
    assert got == _without_repeats(TEXTS)
    assert repeated_text.without_repeats(none).count() == 0


def test_texts_around_a_common_line_spread_over_tasks(spark, monkeypatch):
    draw = random.Random(6)
    some = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, passage, ends = some(70), some(130), [some(60) for _ in range(40)]
    texts = [some(60) + (line if i % 3 else passage) + (draw.choice(ends) if i % 2 else some(60)) for i in range(900)]
    refine_of = repeated_text._mixed_buckets

    def watched(length):
        refine = refine_of(length)

        def small_only(table):
            assert table.num_rows <= 2000 and sum(len(x or b"") for x in table["text"].to_pylist()) < 80_000
            return refine(table)

        return small_only

    monkeypatch.setattr(repeated_text, "_mixed_buckets", watched)
    monkeypatch.setattr(repeated_text, "MIXED_ROWS", 50)
    monkeypatch.setattr(repeated_text, "STRINGS", 400, raising=False)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in repeated_text.without_repeats(frame).collect()}
    assert got == _without_repeats(texts)


def test_source_mix(docs, none):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == len(TEXTS)
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    by_source: dict = {}
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"])
        one = by_source.setdefault(ODD[r.doc_id][2], [0, 0, r.target, 0])
        one[0], one[1], one[3] = one[0] + r["size"], one[1] + r.taken, max(one[3], r["size"])
    total = sum(s for s, *_ in by_source.values())
    assert abs(sum(t for _, _, t, _ in by_source.values()) - 1.5 * total) < 1e-6 * total
    # Fill the sources by weight until none is above twice its size.
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights, targets, left = dict(zip(order, (3, 1, 2, 3))), {}, 1.5 * total
    while True:
        rest = [s for s in order if s not in targets]
        share = {s: left * weights[s] / sum(weights[x] for x in rest) for s in rest}
        full = [s for s in rest if share[s] > 2 * by_source[s][0]]
        if not full:
            targets |= share
            break
        targets |= {s: 2.0 * by_source[s][0] for s in full}
        left = 1.5 * total - sum(targets.values())
    for s, (_, taken, target, largest) in by_source.items():
        assert target == pytest.approx(targets[s]) and abs(taken - target) <= largest
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed(docs).collect()))
    assert mixing.mixed(none).count() == 0


def test_rows_that_share_a_key_go_by_their_own_source(spark):
    rows = [(i if i % 3 else None, f"{s} {i} three four", s) for s, n in (("a", 30), ("b", 400), (None, 60)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {(r.source_size, r.taken) for r in mixing.mixed(docs).where("doc_id is null").collect()}
    assert len({taken for _, taken in plan}) > 1
    taken = {r.source_size: r.taken for r in mixing.mixed(docs).groupBy("source_size").agg(F.sum("taken").alias("taken")).collect()}
    written = mixing.repeated(docs)
    assert written.columns == docs.columns
    assert {r.source: 4 * r["count"] for r in written.groupBy("source").count().collect()} == {"a": taken[120], "b": taken[1600], None: taken[240]}


def test_tokens_equal_the_library(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.read(path)
    texts = [*TEXTS, "It's WE'LL <|endoftext|> ÅÉ ﬁ 漢字 ²³½ 12345 İstanbul\x1c\x85x", "😀😀 a_b!!!??"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encoded(frame, vocabulary).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encoded(none, vocabulary).count() == 0


def test_personal_data_patterns(spark, none):
    plain = {
        0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        1: (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m.split("."))),
        2: (r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and personal_data.luhn(d)),
        3: (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    draw = random.Random(2)
    parts = ["a.b@c.de", "@x.y@z.com_q@r.st", "1.2.3.4", "999.1.1.1.5", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (017) 555-7713", "+", "12", " ", "-", ".", "é", "x", "0000.0.0.255"]
    texts = ["".join(draw.choices(parts, k=12)) for _ in range(3000)]
    for text in texts:
        expected = sorted((m.start(), k, m.end()) for k, (p, good) in plain.items() for m in re.finditer(p, text) if good(m[0]))
        assert personal_data.base_spans(text) == expected, text
    said = ["call +1 (017) 555-7713 now", "mail to a.b@c.de today", "phone (017) 555-7714.", "contact jo(at)mail.com, please", "order 555-123-4567=x", "version 555 1234 5678%"]
    model = personal_data.learn_spans(spark.createDataFrame([(t,) for t in said * 20], "text string"))
    frame = spark.createDataFrame([(1, "call (017) 555-7713 or write to jo(at)mail.com"), (2, None), (3, "order 555-123-4568=y")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.base) for s in r.spans] for r in personal_data.personal_data(frame, model).collect()}
    assert found == {1: [("phone", False), ("email", False)], 2: [], 3: []}
    hidden = {r.doc_id: r.text for r in personal_data.without_personal_data(frame, model).collect()}
    assert hidden == {1: "call <phone> or write to <email>", 2: None, 3: "order 555-123-4568=y"}
    assert personal_data.personal_data(none, personal_data.learn_spans(none)).count() == 0


def test_written_out_addresses_in_any_case():
    for at in ("(at)", "[At]", "(aT)", "[AT]"):
        text = f"write to jo{at}host.com"
        assert (9, 0, len(text)) in personal_data.candidates(text, [])


def test_secret_patterns_and_tagger(spark, none):
    draw = random.Random(4)
    parts = ["token", "API_KEY", "apikey", "password", '"', " ", ":", "=", "abc123", "AKIA", "ABCDEFGH12345678", "deadbeef01234567", "é", "ſecret", "Passwd"]
    name = r"(?:password|passwd|secret|token|api_?key)"
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(rf"(?ai:{name})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secrets.base_spans(text) == sorted(expected), text
    key = lambda: "".join(draw.choices("abcdefABCDEF0123456789", k=32))
    rows = [(i, f"some words then token = {key()} and more" if i % 2 else f"on {i}2024-01-0{i % 9} we sold 1{i:07d}.00 pieces") for i in range(200)]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = secrets.learn_secrets(train)
    test = spark.createDataFrame([(1, f"the credential {key()} was left here"), (2, "we sold 23456789.00 pieces"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.secrets(test, tagger).collect()}
    assert found == {1: ["secret"], 2: [], 3: []}
    assert secrets.secrets(none, secrets.learn_secrets(none)).count() == 0


def test_host_rule_counts(docs, none):
    for r in host_rules.judged(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert often is None or r.n_repeat_words == len(often)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert host_rules.judged(none).count() == 0


def test_bad_hosts_lose_all_and_small_ones_are_not_judged_by_chance(spark):
    rows = [("bad", 100, 90), ("good", 100, 2), ("fine", 100, 4), ("tiny", 1, 1)]
    rates = {r.host: r.rate for r in host_rules.shrunk_rates(spark.createDataFrame(rows, "host string, documents long, failed long")).collect()}
    assert rates["bad"] > 0.5 > rates["good"] and rates["tiny"] < 1


def test_vector_search(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in np.floor(v * 8)] for v in draw.normal(size=(300, 6))]
    vectors[10] = vectors[11] = vectors[12]  # ties
    rows = [*enumerate(vectors), (300, None), (301, [1.0, None] * 3), (302, [float("nan")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.top_inner_products(frame, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 300, 10):
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]
    assert got == expected
    assert vector_search.top_inner_products(frame.where("vec_id < 0"), F.lit(True)).count() == 0
    # Rows that come again, asking or not, take no other partner's place.
    again = frame.unionByName(frame.where("vec_id % 10 < 5")).unionByName(frame.where("vec_id = 20"))
    assert [tuple(r) for r in vector_search.top_inner_products(again, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()] == expected


def test_quality_on_held_out_labels(spark, docs):
    folder = data_dir("sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_model.fit_quality(texts, labels.where(~out), rows=1000)
    right = quality_model.scored(texts, model).join(labels.where(out), "doc_id").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert all(0 <= r.score <= 1 for r in quality_model.scored(docs, model).collect())
    untrained = quality_model.fit_quality(texts, labels.where("false"))
    assert {r.score for r in quality_model.scored(docs, untrained).collect()} == {0.5}


def test_lists_hold_as_of_the_fetch(spark):
    entries = [("bad.org", "spam", 10, True), ("bad.org", "spam", 20, False), ("Bad.org.", "adult", 15, True), ("bad.org", "adult", 15, True), (None, "spam", 1, True)]
    urls = ["http://www.bad.org/x", "https://u:p@BAD.org:80?q", "http://notbad.org", "no url", None]
    rows = [(u, t) for u in urls for t in (9, 10, 15, 20, None)]
    got = url_lists.judged_captures(spark.createDataFrame(rows + rows[:1], "url string, fetched_at int"), spark.createDataFrame(entries, "domain string, list string, at int, listed boolean"))
    held = {9: [], 10: ["spam"], 15: ["adult", "spam"], 20: ["adult"], None: []}
    rows_out = got.collect()
    assert len(rows_out) == len(rows) + 1
    for r in rows_out:
        assert r.lists == (held[r.fetched_at] if r.url in urls[:2] else []) and r.allowed == (not r.lists)


def test_every_letter_of_the_fast_path_encodes_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = bpe.Encoder(bpe.Vocabulary.read(path)), Tokenizer.from_file(path)
    texts = [before + chr(c) + after for c in range(0x300) for before, after in (("", ""), ("a", "b"), ("1", " x"))]
    found = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, f in zip(texts, found) if encoder.encode(t).tolist() != f.ids] == []


def test_byte_tokens_equal_the_library_s_and_decode_to_the_text(docs, none):
    ranks = tree_bpe.Ranks.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks.ids, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected[i] = len(ids), ids.tolist(), digest(ids.tobytes()), digest((text or "").encode())
    assert {r[0]: tuple(r[1:]) for r in tree_bpe.encoded(docs, ranks).collect()} == expected
    assert tree_bpe.encoded(none, ranks).count() == 0

    encoder, draw = tree_bpe.Encoder(ranks), random.Random(2)
    letters = [*map(chr, range(32, 127)), *"éß́一あ가🙂͸\x1c\x85\n\t"]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 50))) for _ in range(2000)]
    texts += ["".join(draw.choices("aeinst", k=draw.randint(1, 300))) for _ in range(300)] + ["ab" * 9000, "<|endoftext|>"]
    texts.append("".join(chr(c) + "a1" for c in range(0x110000) if not 0xD800 <= c < 0xE000))
    for text in texts:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def _vectors(rows, far: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct vectors, and all of them, less ``far``, as arrays of doubles."""
    every = np.array([[x - far for x in v] for _, v in rows if v is not None and len(v) == 6 and None not in v], float)
    return np.unique(every, axis=0), every


@pytest.mark.parametrize("far", [0, 1_000_000, 1 << 45])
def test_whitened_vectors_have_the_identity_as_covariance(spark, far):
    draw = np.random.default_rng(3)
    spread = draw.integers(-3, 4, (6, 6))
    rows = [(i, (far + draw.integers(-40, 40, 6) @ spread).tolist()) for i in range(300)]
    rows += [(None, rows[0][1]), (7, rows[7][1]), (8, None), (9, [1, None, 3, 4, 5, 6]), (10, [1, 2]), (11, [])]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, vector array<long>, n long, component string")
    got = whitening.whitened(frame, count=4).toPandas()

    distinct, every = _vectors(rows, far)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variance, axes = variance[::-1][:4], axes[:, ::-1][:, :4]
    plain = (every - distinct.mean(axis=0)) @ axes / np.sqrt(variance)
    assert len(got) == 4 * len(every) and set(got.n) == {300}
    for k in range(4):
        found = got[got.component == k + 1].whitened.sort_values().to_numpy()
        assert min(np.abs(found - np.sort(sign * plain[:, k])).max() for sign in (1, -1)) < 1e-6
    total = np.trace(np.cov(distinct.T, bias=True))
    assert np.allclose(sorted(set(got.explained), reverse=True), variance / total)
    assert got.identity_error.max() < 1e-9
    one = [int(x) for x in rows[3][1]]
    sums = [sum(int(v[k]) for _, v in rows[:300]) for k in range(6)]
    assert set(got[got.vec_id == 3].deviation.map(int)) == {sum((300 * x - s) ** 2 for x, s in zip(one, sums))}


def test_vectors_without_variance_have_no_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whitening.whitened(frame([])).count() == 0
    assert whitening.whitened(frame([(1, [5, 5]), (2, [5, 5])])).count() == 0
    assert whitening.whitened(frame([(1, [5, 5]), (2, [6, 5])])).count() == 2


def test_equal_variances_give_axes_at_right_angles():
    matrix = np.diag([5, 5, 5, 3, 3, 1, 0]).astype(object)
    roots = whitening.largest_roots([0, 1125, -2550, 2135, -884, 195, -22, 1], 7)
    assert [r / 2**whitening.ROOT_BITS for r in roots] == [5, 5, 5, 3, 3, 1]
    axes = whitening.eigenvectors(matrix, roots)
    assert np.allclose(axes.T @ axes, np.eye(6)) and np.allclose(axes.T @ matrix.astype(float) @ axes, np.diag([5, 5, 5, 3, 3, 1]))


def _plain_trie(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every distinct beginning with its members, found by listing the beginnings of each conversation."""
    members, children = {}, {}
    for i, said in sorted(turns.items()):
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(i)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    sums, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children.get(node, [])]
        words = len(WORD.findall(node[-1][1])) if node else 0
        sums[node] = sum(n for n, _ in below) or 1, sum(n for _, n in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(i) for i in members[node] if len(turns[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((members[node][0], len(node), parent, len(members[node]), len(below), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [2, 64])
def test_trie_of_conversations(spark, block):
    draw = random.Random(4)
    # Made-up turns; most conversations copy the beginning of an earlier one, some all of it.
    turns: dict[int, list[tuple[str, str]]] = {5: []}
    for i in [*range(6, 90), 1000, -3, 2]:
        start = list(draw.choice([*turns.values()]))[: draw.choice([1, 2, 5, 99])]
        turns[i] = start + [(draw.choice(["user", ""]), draw.choice(["", "yes", "one  two\n", "é" * 70])) for _ in range(draw.randint(0, 3))]
    turns[91] = [("user", "on and on")] * 300
    rows = [(i, None if k == 0 else k, r or None, t or None, 1) for i, said in turns.items() for k, (r, t) in enumerate(said)]
    draw.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in turns] * 2, "conv_id long")
    got = prefix_trie.prefix_trie(frame, ids, block_turns=block).collect()
    assert {tuple(r) for r in got} == _plain_trie(turns) and len(got) == len(_plain_trie(turns))


def test_trie_of_hardly_any_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    none = spark.createDataFrame([], schema)
    assert prefix_trie.prefix_trie(none).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1, 0)]
    one = spark.createDataFrame([(4, 1, "user", "yes"), (4, 1, "user", "yes")], schema)
    assert {tuple(r)[:7] for r in prefix_trie.prefix_trie(one).collect()} == {(4, 0, None, 1, 1, 1, 0), (4, 1, 4, 1, 1, 1, 0), (4, 2, 4, 1, 0, 1, 0)}


def test_long_texts_full_of_spans_take_time_in_proportion():
    # Made-up addresses and credentials.
    text = "Ann Lee (ann at) x.org, ann@x.org 10.0.0.1 token=a1b2c3d4e5 x9y8z7w6v5u4 " * 20_000
    start = time.monotonic()
    base = personal_data.base_spans(text)
    found = personal_data.candidates(text, base)
    assert len(base) == 40_000 and time.monotonic() - start < 60
    assert all(spans.Taken((a, b) for a, _, b in base[:50]).free(a, b) for a, _, b in found[:20])


def test_taken_spans_tell_what_is_free():
    draw = random.Random(6)
    every = [(a, a + draw.randint(1, 9)) for a in (draw.randint(0, 80) for _ in range(12))]
    taken = spans.Taken(every)
    for a in range(90):
        for b in range(a + 1, 95):
            hit = sorted((x, y) for x, y in every if x < b and a < y)
            assert taken.overlapping(a, b) == hit and taken.free(a, b) == (not hit)


def test_strings_of_any_length_are_cut(spark):
    draw = random.Random(9)
    shared = "".join(draw.choices("abcdefgh ", k=3000))
    rows = [(1, "x" + shared), (2, shared + "y"), (3, shared[:900])]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=1000)
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 3000, 3: 0}
    with pytest.raises(ValueError):
        repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=20)
