import random
import re
from collections import Counter

import pytest

from eventlens.llm.repeats import BYTES, WORDS, without_repeats
from tests.llm.rows import documents, odd_texts, words


def by_hand(texts):
    """Removed spans per text, from a count of all strings of 400 bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone, spans = bytearray(len(d)), []
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        for i, g in enumerate(gone):
            if g and (not i or not gone[i - 1]):
                spans.append([i, i])
            if g:
                spans[-1][1] = i + 1
        out.append([tuple(s) for s in spans])
    return data, out


def made(rng):
    """Made-up texts that share passages of just under, exactly and over 400 bytes, and periodic ones."""
    part = [words(rng, 300)[:n] for n in (399, 400, 401, 430, 900)]
    texts = [words(rng, rng.randint(0, 60)) + p + words(rng, rng.randint(0, 60)) for p in part * 4]
    texts += [part[3] + part[3], part[4][:500], part[4][300:], "é" + part[3], "日本" * 100, "日本" * 90 + "x" + "日本" * 80]
    texts += ["a" * 400, "a" * 401, "b" * 1200, "c" * 400, "xy" * 300, "x" * 399]
    return [*texts, *odd_texts()[:75], words(rng, 500), None, ""]


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_match_a_full_count(spark, crowd):
    texts = made(random.Random(8))
    data, want = by_hand(texts)
    rows = without_repeats(documents(spark, texts), crowd=crowd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        i = r.doc_id
        assert [tuple(s) for s in r.removed] == want[i], (i, texts[i][:50])
        edges = [0, *(x for s in want[i] for x in s), len(data[i])]
        assert bytes(r.kept) == b"".join(data[i][a:b] for a, b in zip(edges[::2], edges[1::2]))


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_passages_of_fifty_words_match_a_full_count(spark, crowd):
    rng = random.Random(5)
    part = [words(rng, n, "ab") for n in (49, 50, 51, 70)]  # made-up passages, most of them under 400 bytes
    texts = [words(rng, rng.randint(0, 30)) + "\n" + p + " \t" + words(rng, rng.randint(0, 30)) for p in part * 3]
    texts += [part[1].replace(" ", "\n"), "x " * 49, "y " * 51, "z " * 200, "日本 é " * 40, *made(rng)]
    found = [list(re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())) for t in texts]
    plain = [[w[0] for w in f] for f in found]
    often = Counter(tuple(p[k:k + 50]) for p in plain for k in range(len(p) - 49))
    data, by_bytes = by_hand(texts)
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts), crowd=crowd, measures=(BYTES, WORDS)).collect()}
    for i, (f, p) in enumerate(zip(found, plain, strict=True)):
        gone = bytearray(len(data[i]))
        spans = [(f[k].start(), f[k + 49].end()) for k in range(len(p) - 49) if often[tuple(p[k:k + 50])] > 1]
        for a, b in [*spans, *by_bytes[i]]:
            gone[a:b] = b"\1" * (b - a)
        assert bytes(rows[i].kept) == bytes(c for c, g in zip(data[i], gone, strict=True) if not g), (i, texts[i][:50])


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
