import random

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, words


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(9)
    shared = words(rng, 100)
    own = [words(rng, rng.randint(30, 90)) for _ in range(40)]
    texts = ["\n".join(["menu and so on", t, shared if i % 10 == 0 else "end"]) for i, t in enumerate(own)]
    texts += [texts[1], texts[1] + ".", "123 456", *odd_texts()]
    rows = [(i, t, "xx" if i % 2 else "yy", f"s{i % 12}", len(t or ""), "kept") for i, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long, mark string"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    found = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, found[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        found.append(spark.read.parquet(str(tmp_path / name)))
    assert all(f.columns == docs.columns for f in found[:-1])
    ids = [{r.doc_id for r in f.select("doc_id").collect()} for f in found]
    assert 42 not in ids[1] and set(range(42)) <= ids[1] == ids[2]
    assert set(range(40)) <= ids[3] == ids[4] == ids[5] and 40 not in ids[3]
    last = {r.doc_id: r for r in found[4].collect()}
    assert all("menu" not in last[i].text and last[i].n_chars == len(last[i].text) for i in range(40))
    assert shared[50:450] not in last[0].text and own[2] in last[2].text
    assert 41 in last and last[1].text == ""  # its 59 words also stand in document 41
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == found[5].count()


def test_a_passage_of_over_fifty_words_goes_however_short_they_are(spark):
    rng = random.Random(4)
    shared = words(rng, 55, "abc")[:330]  # made up; shorter than 400 bytes
    texts = [words(rng, 40) + f" {shared} " + words(rng, 40) for _ in range(2)] + [words(rng, 100)]
    left = {r.doc_id: r.text for r in corpus_pipeline.own_passages(spark, documents(spark, texts), "").collect()}
    assert left == {i: t.replace(shared, "") for i, t in enumerate(texts)}


def test_unlabelled_documents_stay(spark):
    texts = [*odd_texts(), "123 456", "½ _ 7", "речь", "語"]
    docs = documents(spark, texts)
    assert docs.where("lang is not null").count() == 0
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i for i, t in enumerate(texts) if t and any(c.isalpha() for c in t)}
    assert len(kept) == len(texts) - 6


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert out.count() == 0
