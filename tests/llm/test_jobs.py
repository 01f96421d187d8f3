"""The jobs over a folder of tables against plain Python, on made-up documents with odd ones among them."""

import hashlib
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlens.llm import jobs
from tests.llm.rows import documents, odd_texts
from tests.llm.test_near_duplicates import by_search, plain_fingerprint

PASSAGE = "a passage that stands in two documents and is longer than the others; " * 8
TEXTS = [*odd_texts(), PASSAGE + "one end", "another start " + PASSAGE, "É " * 250, "menu\n\nmenu\n # * $ a b c"]
IDS = [7 * i + 3 for i in range(len(TEXTS))]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    documents(spark, TEXTS, ids=IDS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    rng = np.random.default_rng(3)
    vectors = [*(rng.normal(size=(200, 12)) * np.arange(1, 13)).tolist(), None, [None] * 12, [float("inf")] * 12]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == IDS
    return {r.doc_id: r for r in rows}


def test_shards(spark, root):
    rows = by_id(jobs.document_shards(spark, root))
    slots = defaultdict(list)
    for i, text in zip(IDS, TEXTS, strict=True):
        data, r = (text or "").encode(), rows[i]
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_near_duplicates(spark, root):
    rows = by_id(jobs.near_duplicate_documents(spark, root))
    prints = {i: plain_fingerprint(t) for i, t in zip(IDS, TEXTS, strict=True)}
    component = by_search(IDS, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {
        i: (f"{prints[i]:016x}", component[i]) for i in IDS}


def test_quality_measures(spark, root):
    rows = by_id(jobs.document_quality(spark, root))
    for i, text in zip(IDS, TEXTS, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often, repeated = Counter(windows), set()
        for k, w in enumerate(windows):
            repeated.update(range(k, k + 8) if often[w] > 1 else ())
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_repeated_passages(spark, root):
    rows = by_id(jobs.documents_without_repeats(spark, root))
    data = {i: (t or "").encode() for i, t in zip(IDS, TEXTS, strict=True)}
    often = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, dtype=bool)
        for k in range(len(d) - 399):
            gone[k:k + 400] |= often[d[k:k + 400]] > 1
        gone = gone[:len(d)]
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(d), gone.sum(), spans, hashlib.sha256(kept).hexdigest())
    assert sum(r.n_removed > 0 for r in rows.values()) > 3


def test_distinct_documents(spark, root):
    rows = by_id(jobs.distinct_documents(spark, root))
    plain = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in zip(IDS, TEXTS, strict=True)}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in rows.items()} == {
        i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in plain.items()}


def test_whitened_vectors(spark, root):
    rows = jobs.whitened_vectors(spark, root).collect()
    table = spark.read.parquet(f"{root}/embeddings.parquet").where("vec_id < 200").orderBy("vec_id").collect()
    x = np.floor(1024 * np.array([r.embedding for r in table])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 8 * n and {r.n for r in rows} == {n}
    for r in rows:
        assert r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-4)
        want = centred[r.vec_id] @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6)
        assert r.identity_error <= 1e-4
