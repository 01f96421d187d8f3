"""Language identification of whole texts, mixed ones included.

Each word gets a log-likelihood per language from its letter groups, among the
languages that are written in its script.  A Viterbi pass over the words, with a
penalty for each switch, labels spans; the language of most letters is the text's.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import held_out

UNKNOWN = "und"
#: Texts per language, about, that the letter groups are counted in.
SAMPLE = 2_000
BUCKETS = 1 << 16
#: Log-likelihood that a switch of language costs.
SWITCH = 12.0
MEMO_WORDS = 500_000

WORDS = re.compile(r"[^\W\d_]+")

#: First code points of blocks of letters, and the script each belongs to.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "other Indic"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x3040, "Kana"),
    (0x3130, "Hangul"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFF21, "Latin"),
    (0xFF66, "Kana"), (0x20000, "Han"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = [start for start, _ in SCRIPTS]
_SCRIPT_OF = [SCRIPT_NAMES.index(name) for _, name in SCRIPTS]


def script(word: str) -> int:
    """The position in SCRIPT_NAMES of the script of a word's first letter."""
    return _SCRIPT_OF[bisect_right(_STARTS, ord(word[0])) - 1]


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word itself and of its groups of two and three letters, edges marked.

    Returns the position of the word and the bucket, for all groups of all words at once.
    """
    letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    owners = [np.arange(len(words))]
    found = [np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))]
    group = letters
    for size in (2, 3):
        group = (group[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1:]) * np.uint64(0xBF58476D1CE4E5B9)
        inside = owner[:len(group)] == owner[size - 1:]
        owners.append(owner[:len(group)][inside])
        found.append(group[inside] >> np.uint64(32))
    return np.concatenate(owners), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def lowered(text: str) -> str:
    """``text`` in lower case, unless that would move its characters."""
    low = text.lower()
    return low if len(low) == len(text) else text


class LanguageModel:
    """Log-likelihoods of letter groups by language, and the scripts that each language uses."""

    def __init__(self, languages: list[str], groups: np.ndarray, scripts: np.ndarray):
        """``groups``: counts by bucket and language; ``scripts``: counts of words by script and language."""
        self.languages = languages
        likelihood = np.log((groups + 0.5) / (groups.sum(axis=0) + 0.5 * len(groups)))
        self.likelihood = likelihood.astype(np.float32)
        self.used = scripts > 0.001 * scripts.sum(axis=0)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word: groups overlap about twofold, so their sum is halved; 0 for the best language."""
        owner, group = letter_groups(words)
        scores = np.stack([np.bincount(owner, column[group], len(words)) for column in self.likelihood.T], axis=1) / 2
        used = self.used[[script(w) for w in words]]
        scores[~used] = -np.inf
        best = scores.max(axis=1, keepdims=True)
        told = np.isfinite(best[:, 0]) & np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
        return np.where(told[:, None], np.maximum(scores - np.where(np.isfinite(best), best, 0), -30), 0)


def span_labels(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language (column) for each word (row), where every change costs ``switch``."""
    best = int(scores.sum(axis=0).argmax())
    # A stretch in another language pays only if it gains more than one switch.
    gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]], dtype=np.float64), axis=0)
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= switch:
        return np.full(len(scores), best)
    rows = scores.tolist()
    totals, tops = [rows[0]], [0]
    for row in rows[1:]:
        total = totals[-1]
        top = max(total)
        tops.append(total.index(top))
        totals.append([max(t, top - switch) + s for t, s in zip(total, row, strict=True)])
    label = totals[-1].index(max(totals[-1]))
    labels = [label]
    for total, top in zip(reversed(totals[:-1]), reversed(tops[1:]), strict=True):
        label = top if total[label] < total[top] - switch else label
        labels.append(label)
    return np.array(labels[::-1])


class Reader:
    """Labels texts by a model and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.scores = np.empty((1024, len(model.languages)), np.float32)
        self.limit = max(1024, min(MEMO_WORDS, 40_000_000 // max(1, len(model.languages))))

    def _known(self, words: list[str]) -> np.ndarray:
        rows = self.rows
        if len(rows) > self.limit:
            rows.clear()
        new = list({w for w in words if w not in rows})
        if new:
            first, end = len(rows), len(rows) + len(new)
            while end > len(self.scores):
                self.scores = np.concatenate([self.scores, np.empty_like(self.scores)])
            self.scores[first:end] = self.model.word_scores(new)
            rows.update(zip(new, range(first, end), strict=True))
        return self.scores[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]

    def read(self, text: str | None) -> tuple[str, float, list[tuple[int, int, str]]]:
        """Language, score, and spans (first character, end, language) of a text."""
        text = lowered(text or "")
        words = WORDS.findall(text)
        if not any(any(map(str.isalpha, w)) for w in words) or not self.model.languages:
            return UNKNOWN, 0.0, []
        scores, languages = self._known(words), self.model.languages
        labels = span_labels(scores)
        letters = np.bincount(labels, np.fromiter(map(len, words), np.int64, len(words)), len(languages))
        best = int(letters.argmax())
        total = scores[labels == best].sum(axis=0, dtype=np.float64)
        score = letters[best] / letters.sum() / np.exp(np.minimum(total - total[best], 50)).sum()
        cuts = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        if not len(cuts):
            return languages[best], float(score), [(0, len(text), languages[best])]
        wanted, starts = set(cuts.tolist()), [0]
        starts += [m.start() for i, m in enumerate(WORDS.finditer(text)) if i in wanted]
        spans = [(a, b, languages[labels[i]]) for a, b, i in
                 zip(starts, [*starts[1:], len(text)], [0, *cuts], strict=True)]
        return languages[best], float(score), spans


def learned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model from the texts with a language that are not held out, about SAMPLE of each language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(F.col(id_col))).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    groups = np.zeros((BUCKETS, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    if not languages:
        return LanguageModel(languages, groups, scripts)
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE / n))))
    sample = known.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in WORDS.findall(lowered(t)))
                if not words:
                    continue
                weight = np.fromiter(words.values(), np.float64, len(words))
                owner, group = letter_groups(list(words))
                by_group = np.bincount(group, weight[owner], BUCKETS)
                by_script = np.bincount([script(w) for w in words], weight, len(SCRIPT_NAMES))
                n = np.concatenate([by_group, by_script])
                yield pd.DataFrame({"lang": lang, "bucket": np.flatnonzero(n), "n": n[n > 0].astype(np.int64)})

    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    both = np.concatenate([groups, scripts])
    found = counts.toPandas()  # at most a row for each bucket, script and language
    both[found["bucket"], found["lang"].map(languages.index)] = found["n"]
    return LanguageModel(languages, both[:BUCKETS], both[BUCKETS:])


def has_letter(text: Column) -> Column:
    """Whether a text can be in any language; false for null."""

    @F.pandas_udf("boolean")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return read(text)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``spans`` for a column of texts.

    A text that is null or has no letter is ``und`` with score 0 and no spans.  The score is the
    share of letters in the language's spans times its probability there.
    """

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for texts in batches:
            found = [reader.read(t) for t in texts]
            yield pd.DataFrame({
                "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                "spans": [[dict(zip(("start", "end", "lang"), s, strict=True)) for s in f[2]] for f in found]})

    return read(text)
