import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm.language import language_of, learned, script, span_labels
from eventlens.llm.tables import held_out

#: Made-up languages: syllables that their words are built from.
SYLLABLES = {"aa": "ka lo mi ter un", "bb": "sch ei ver ung pf", "cc": "жа ли мо тер ун"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(st.integers(-9, 0), min_size=3, max_size=3), min_size=1, max_size=7), st.integers(1, 12))
def test_spans_are_the_best_of_all_labellings(rows, switch):
    scores = np.array(rows, dtype=np.float64)
    value = lambda labels: (scores[np.arange(len(labels)), labels].sum()
                            - switch * np.count_nonzero(np.diff(labels)))
    every = np.array(np.meshgrid(*[range(3)] * len(rows))).reshape(len(rows), -1).T
    assert value(span_labels(scores, switch)) == max(value(x) for x in every)


def test_held_out_texts_and_mixed_ones(spark):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [text(rng, lang, rng.randint(3, 40)) for lang in langs]
    mixed = text(rng, "aa", 60) + " " + text(rng, "bb", 30)
    odd = [None, "", " 12 ²³ _ !", mixed, text(rng, "cc", 20_000), "한국어"]
    rows = [(i, t, lang, 0) for i, (t, lang) in enumerate(zip([*texts, *odd], [*langs, *[None] * len(odd)], strict=True))]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, score int")
    found = docs.select("*", held_out(F.col("doc_id")).alias("out"),
                        language_of(F.col("text"), learned(docs)).alias("f")).collect()
    tested = [r for r in found if r.out and r.lang]
    assert len(tested) > 30 and sum(r.f.lang_pred == r.lang for r in tested) >= 0.97 * len(tested)
    by_id = {r.doc_id: r.f for r in found}
    assert [by_id[i].lang_pred for i in range(300, 303)] == ["und"] * 3
    assert by_id[303].lang_pred == "aa" and [s.lang for s in by_id[303].spans] == ["aa", "bb"]
    assert abs(by_id[303].spans[1].start - mixed.index(" ", len(mixed) * 6 // 10)) < len(mixed) / 5
    assert by_id[304].lang_pred == "cc" and by_id[305].lang_pred in SYLLABLES
    assert all(0 <= f.score <= 1 for f in by_id.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert docs.select(language_of(F.col("text"), learned(docs))["lang_pred"]).first()[0] == "und"
    assert docs.where("false").select(language_of(F.col("text"), learned(docs))).count() == 0


def test_scripts():
    assert script("word") == script("éa") != script("слово") != script("日本")
