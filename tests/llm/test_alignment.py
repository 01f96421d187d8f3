import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import jobs
from eventlens.llm.alignment import Rows, aligned, groups, overlaps, shared_groups
from tests.llm.rows import documents, odd_texts, words

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def dense(m):
    out = np.zeros((len(m.starts) - 1, m.width), int)
    np.add.at(out, (m.row_of(), m.columns), m.values)
    return out


def test_products_match_dense_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (rng.integers(0, 3, size) * (rng.random(size) < 0.3) for size in ((7, 9), (9, 5)))
        x, y = (Rows(np.r_[0, np.cumsum((m > 0).sum(axis=1))], np.nonzero(m)[1], m[m > 0], m.shape[1]) for m in (a, b))
        assert (dense(x.times(y)) == a @ b).all() and (dense(x.transposed()) == a.T).all()


def test_links_of_a_text():
    ends = np.array([2, 3, 7, 8]), np.array([1, 3, 5, 7, 8])
    links = overlaps(*ends)
    assert dense(links).tolist() == [[1, 1, 0, 0, 0], [0, 1, 0, 0, 0], [0, 0, 2, 2, 0], [0, 0, 0, 0, 1]]
    own = groups(links, ends[0][links.row_of()] == ends[1][links.columns])
    assert [dense(g).tolist() for g in own] == [[[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]],
                                                [[1, 1, 0, 0, 0], [0, 0, 1, 1, 0], [0, 0, 0, 0, 1]]]
    assert dense(shared_groups(*own)).tolist() == [[1, 1, 0, 0, 0], [1, 1, 0, 0, 0], [0, 0, 1, 1, 0], [0, 0, 0, 0, 1]]


def by_hand(texts):
    """Token ids, groups and links of each text, token by token, with the vocabularies' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {}
    for byte in range(256):  # the letter that stands for a byte, by way of a decoder that knows them
        for letter in map(chr, range(0x21, 0x180)):
            if byte < 128 and ByteLevel().decode([letter]) == chr(byte):
                letters[letter] = byte
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters |= {chr(x): x for x in plain if x >= 128}
    letters |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain) if x >= 128}
    out = []
    for text in texts:
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        spell_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in x]
        spell_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not text or b"".join(spell_a) != (" " + text).encode() or b"".join(spell_b) != (" " + text).encode():
            out.append(([], [], "", [], []))
            continue
        spans = []
        for tokens in (spell_a, spell_b):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        shared = {e for _, e in spans[0]} & {e for _, e in spans[1]}
        spelled, i, j = [], 0, 0
        for end in sorted(shared):
            k, m = next(n for n, s in enumerate(spans[0]) if s[1] == end) + 1, next(n for n, s in enumerate(spans[1]) if s[1] == end) + 1
            spelled.append(",".join(map(str, x[i:k])) + "|" + ",".join(map(str, y[j:m])))
            i, j = k, m
        links = [(n, m, x[n] << 32 | y[m], min(s[1], t[1]) - max(s[0], t[0]), int(s[1] == t[1]))
                 for n, s in enumerate(spans[0]) for m, t in enumerate(spans[1]) if s[0] < t[1] and t[0] < s[1]]
        out.append((x, y, ";".join(spelled), links, [(x[n], y[m]) for n, m, *_, closes in links if closes]))
    return out


def sample():
    rng = random.Random(4)
    odd = ["a▁b", "  two  spaces ", "tab\tline\n\n end", "<s>plain</s> <|endoftext|>", "日本語 text 𝔘𝔫𝔦 🙂🙂", "don't I'll 12345 x=y", "\x00\x01",
           " " * 50, "a" * 300, "ﬁ é́", "naïve café"]
    return [*odd, *odd[:3], *[t for t in odd_texts() if len(t or "") < 2000], "Plain English words, mostly. " * 20, words(rng, 50, "éü日abc")]


def test_aligned_texts_match_a_plain_search(spark):
    texts = sample()
    want = by_hand(texts)
    found = aligned(documents(spark, texts), *FILES).collect()
    assert len(found) == len(texts)
    for r in found:
        a, b, spelled, links, _ = want[r.doc_id]
        assert (r.a_ids, r.b_ids, r.groups) == (a, b, spelled), texts[r.doc_id]
        assert list(zip(*r.links)) == links
    closing = aligned(documents(spark, texts), *FILES, links=("b", "a"), closing_only=True).collect()
    assert [list(zip(*r.links)) for r in closing] == [[(x[1], x[0]) for x in want[r.doc_id][3] if x[-1]] for r in closing]


def test_link_counts_over_all_documents(spark, tmp_path):
    texts = sample()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    want = by_hand(texts)
    counts = Counter(pair for *_, pairs in want for pair in pairs)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = jobs.aligned_tokens(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, spelled, _, pairs = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), spelled.count("|"), len(pairs))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        assert r.groups_sha256 == (sha256(spelled.encode()).hexdigest() if spelled else "")


def test_empty_table(spark):
    assert aligned(documents(spark, []).withColumn("links", F.lit(1)), *FILES).count() == 0
