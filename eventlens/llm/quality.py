"""Document quality by rules that vote or abstain, with DataFrame functions only.

Each rule looks at one measure of a text and votes good, bad or not at all.  How far
a rule can be trusted is not set by hand: expectation-maximisation estimates, from how
the votes of all documents agree, how often it votes each way on good and on bad
documents.  A document's quality is the posterior probability under that model.
Only the histogram of vote patterns reaches the driver (3 ** rules rows at most).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
STEPS = 100

#: Measures of a text, all longs.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ends",
            "n_distinct", "n_capitals")

#: name: (measure as SQL, votes bad when, votes good when).  Otherwise a rule abstains, as all do
#: without words.  Only signs of prose vote good: that a text lacks one fault says little about the others.
RULES = {
    "symbols": ("n_symbols / n_words", "> 0.1", None),
    "capitals": ("n_capitals / n_words", "> 0.3", None),
    "repeated words": ("n_repeat_words / n_words", "> 0.3", None),
    "repeated lines": ("n_dup_lines / n_lines", "> 0.4", None),
    "variety": ("n_distinct / n_words", "< 0.3", "> 0.6"),
    "sentence ends": ("n_ends / n_lines", "< 0.3", "> 0.6"),
    "word length": ("word_chars / n_words", "NOT BETWEEN 3 AND 10", "BETWEEN 4 AND 7"),
}
#: What is known of the rules beforehand: none calls more than this share of the good documents bad.
MAX_FALSE_ALARMS = 0.01


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _covered(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs again; ``hashes`` has one for each window."""

    def repeated(ranked: Column) -> Column:
        """Positions whose hash is that of a neighbour in hash order."""
        def twin(x: Column, k: Column) -> Column:
            same = (F.get(ranked, k - 1)["h"] == x["h"], F.get(ranked, k + 1)["h"] == x["h"])
            return F.when(same[0], x["i"]).when(same[1], x["i"])

        return F.sort_array(F.filter(F.transform(ranked, twin), lambda i: i.isNotNull()))

    def add(seen: Column, i: Column) -> Column:
        end = i + WINDOW_WORDS
        return F.struct((seen["n"] + end - F.greatest(i, seen["end"])).alias("n"), end.alias("end"))

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(_bound(ranked, repeated), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                       add, lambda seen: seen["n"])


def measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and MEASURES of every row, from its whole text (null: no words)."""
    text, words, lines = F.coalesce(F.col(text_col), F.lit("")), F.col("words"), F.col("lines")
    split = docs.select(
        F.col(id_col).alias("id"), text.alias("text"),
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW_WORDS + 1),
                           lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS)))

    repeats = _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), windows),
                     lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.size(words) >= WINDOW_WORDS, repeats).otherwise(0),
        "n_lines": F.size(lines),
        "n_ends": F.size(F.filter(lines, lambda x: x.rlike(r"[.!?][ \t-\r]*$"))),
        "n_distinct": F.size(F.array_distinct(words)),
        "n_capitals": F.size(F.filter(words, lambda w: (F.length(w) > 1) & (w == F.upper(w)) & (w != F.lower(w)))),
    }
    return split.select(F.col("id").alias(id_col), *(found[m].cast("long").alias(m) for m in MEASURES))


def votes() -> list[Column]:
    """One column per rule: 2 good, 1 bad, 0 abstains."""
    return [F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {value} {bad} THEN 1 "
                   + (f"WHEN {value} {good} THEN 2 " if good else "") + "ELSE 0 END")
            for value, bad, good in RULES.values()]


def vote_weights(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[list[float]]]:
    """The log odds of good against bad: at the outset, and added by each vote of each rule.

    ``patterns`` counts the documents by their votes.  The outset is the share of documents
    without any bad vote, from which estimation starts too.  A rule is taken to be no worse than
    chance, so a bad vote never speaks for a document, nor a good vote against it.
    """
    total, weights = sum(patterns.values()), [[0.0] * 3 for _ in RULES]
    clean = sum(n for p, n in patterns.items() if 1 not in p)
    prior = math.log((clean + 1) / (total - clean + 1))
    good = {p: 0.05 if 1 in p else 0.95 for p in patterns}
    for _ in range(STEPS if total else 0):
        for r in range(len(RULES)):
            counts = [[1.0] * 3, [1.0] * 3]
            for p, g in good.items():
                counts[0][p[r]] += patterns[p] * (1 - g)
                counts[1][p[r]] += patterns[p] * g
            on_bad, on_good = ([n / sum(c) for n in c] for c in counts)
            on_good[1] = min(on_good[1], MAX_FALSE_ALARMS)
            weights[r] = [0.0, min(0.0, math.log(on_good[1] / on_bad[1])), max(0.0, math.log(on_good[2] / on_bad[2]))]
        odds = {p: prior + sum(w[v] for w, v in zip(weights, p, strict=True)) for p in patterns}
        good = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for p, x in odds.items()}
    return prior, weights


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, MEASURES, ``quality`` (0 to 1), ``base_failed`` and ``kept`` of every row.

    Words are cut at ASCII white space.  ``base_failed`` holds for texts with fewer than
    20 words or with over 30 % of their words in 8-word windows that occur again; such texts are never kept,
    others are if their quality is at least one half.  Null, empty and blank texts have no words.
    """
    rated = stored(measures(docs, id_col, text_col).withColumn("votes", F.array(*votes())), "measures")
    prior, weights = vote_weights({tuple(r[0]): r[1] for r in rated.groupBy("votes").count().collect()})
    odds = F.lit(prior)
    for r, (_, bad, good) in enumerate(weights):
        odds = odds + F.when(F.col("votes")[r] == 1, bad).when(F.col("votes")[r] == 2, good).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rated.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5)).drop("votes"))
