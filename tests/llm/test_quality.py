import random
import re

from eventlens.llm.quality import RULES, judged, vote_weights
from tests.llm.rows import documents, odd_texts, words


def by_hand(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen, covered = {}, set()
    for i in range(len(w) - 7):
        seen.setdefault(tuple(w[i:i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered.update(j for i in at for j in range(i, i + 8))
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    part = words(rng, 12)
    texts = [*odd_texts(), "a " * 50, f"{part} x {part}\n{part}\n{part}", f"\t{part}\r\n\x0b{part} ", "\n\n#*$ %&|<>\n#*$ %&|<>",
             "a b c d e f g h", "a b c d e f g h i a b c d e f g h", "\x1c  \x85 x", "𝒳 " * 25]
    rows = {r.doc_id: r for r in judged(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, want = rows[i], by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)[:80]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept) and 0 <= r.quality <= 1
    assert judged(documents(spark, [])).count() == 0


def test_junk_is_told_from_prose(spark):
    rng = random.Random(6)
    prose = [". ".join(words(rng, 12, "abcdefghijklmnopqrst") for _ in range(8)) + "." for _ in range(200)]
    symbols = [re.sub(" ", "*** ", t) for t in prose[:20]]
    shouts = [t.upper() for t in prose[20:40]]
    rows = {r.doc_id: r.kept for r in judged(documents(spark, [*prose, *symbols, *shouts])).collect()}
    assert sum(rows[i] for i in range(200)) >= 198
    assert not any(rows[i] for i in range(200, 240))


def test_a_rule_that_contradicts_the_others_counts_little():
    n = len(RULES)
    votes = lambda **at: tuple(at.get(f"r{i}", 2) for i in range(n))
    prior, weights = vote_weights({votes(): 800, votes(r0=1, r1=1, r4=1): 100, votes(r6=1): 60, votes(r0=1, r1=1): 40})
    assert prior > 0 and weights[0][1] < weights[6][1]
    assert vote_weights({}) == (0.0, [[0.0] * 3] * n)
