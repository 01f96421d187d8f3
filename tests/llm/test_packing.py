import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm import packing
from eventlens.llm.packing import packed, shortest_pack_first, token_pieces
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_library_ids_and_fill_sequences(spark, vocabulary):
    texts = [*odd_texts(), "it's 42 <|endoftext|> café x y z\x1cw\tv\r\nu", "İΣ Σ"]
    rows = packed(token_pieces(documents(spark, texts), vocabulary, most=64), ["doc_id", "start"], most=64).collect()
    library = Tokenizer.from_file(vocabulary)
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = list(np.frombuffer(r.ids, "<u4"))
        assert len(ids) == r.length <= 64 and r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += ids
    for i, text in enumerate(texts):
        assert got[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1], repr(text)[:80]
    spans = {}
    for r in rows:
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for s in spans.values():
        s.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(s, s[1:])) and s[0][0] == 0 and sum(s[-1]) <= 64
    assert sorted(spans) == list(range(len(spans)))
    assert sum(r.length for r in rows) > 0.97 * 64 * len(spans)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50), min_size=1))
def test_every_rank_gets_its_own_place(histogram):
    steps = shortest_pack_first(histogram, 32)
    lengths = [n for n in sorted(histogram, reverse=True) for _ in range(histogram[n])]
    used = {}
    for rank, length in enumerate(lengths):
        first, sequence, per, offset, size = steps[np.searchsorted(steps[:, 0], rank, side="right") - 1]
        assert size == length
        at = (sequence + (rank - first) // per, offset + (rank - first) % per * length)
        used.setdefault(at[0], []).append((at[1], length))
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and sum(spans[-1]) <= 32
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))


def test_words_are_remembered_from_one_task_to_the_next(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()
    packing._tokenizer(definition).encode("seldom")
    assert "seldom" in packing._tokenizer(definition).memo


def test_empty_table(spark, vocabulary):
    assert packed(token_pieces(documents(spark, []), vocabulary), ["doc_id"]).count() == 0
