from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventlens.llm import exact, jobs
from tests.llm.rows import documents, odd_texts

CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def made():
    texts = odd_texts()
    return [*texts, *["Copy of ONE text É"] * 40, *["copy of one text É"] * 30, "copy of one text é", *texts[:9], "WORD", "A", "a"]


def check(rows, texts, ids):
    groups = defaultdict(list)
    for i, text in zip(ids, texts, strict=True):
        groups[(text or "").translate(CAPITALS)].append(i)
    want = {i: (max(own), len(own)) for own in groups.values() for i in own}
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert all((r.keep_id, r.group_size, r.kept) == (*want[r.doc_id], r.doc_id == want[r.doc_id][0]) for r in rows)


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text) % 7], ids=["sha256", "clashing"])
def test_groups_of_equal_texts(spark, tmp_path, monkeypatch, digest):
    monkeypatch.setattr(exact, "CROWD", 8)  # so that the large groups are dealt into pieces
    texts = made()
    ids = [(7 * i) % 1009 for i in range(len(texts))]
    path = str(tmp_path / "docs")
    documents(spark, texts, ids).repartition(3).write.parquet(path)
    seen = exact.SeenTexts(spark, str(tmp_path / "work"), digest=digest)
    seen.take_in(path)
    check(seen.verdicts(spark.read.parquet(path)).collect(), texts, ids)


def test_files_that_arrive_later(spark, tmp_path):
    texts, path = made(), str(tmp_path / "docs")
    half = len(texts) // 2
    ids = list(range(len(texts)))
    for part in (slice(0, half), slice(half, None)):
        documents(spark, texts[part], ids[part]).write.mode("append").parquet(path)
        exact.SeenTexts(spark, str(tmp_path / "work")).take_in(path)  # each time as after a restart
    check(exact.SeenTexts(spark, str(tmp_path / "work")).verdicts(spark.read.parquet(path)).collect(), texts, ids)


def test_repeated_and_missing_ids(spark, tmp_path):
    documents(spark, ["x", "X", "x", "y", None, ""], [5, 5, None, None, None, 1]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.distinct_documents(spark, str(tmp_path)).collect()
    assert sorted((r.text_sha256[:4], r.keep_id, r.group_size, r.kept) for r in rows) == sorted(
        (sha256(t.encode()).hexdigest()[:4], keep, n, kept) for t, keep, n, kept in
        [("x", 5, 3, True), ("x", 5, 3, False), ("x", 5, 3, False), ("y", None, 1, True), ("", 1, 2, False), ("", 1, 2, True)])


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.distinct_documents(spark, str(tmp_path)).count() == 0
