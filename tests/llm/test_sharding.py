import numpy as np
import pytest

from eventlens.llm.sharding import into_shards, permuted
from tests.llm.rows import documents, odd_texts


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(n):
    rows = np.arange(n)
    places = permuted(rows, n)
    assert sorted(places) == list(rows)
    assert (permuted(places, n, inverse=True) == rows).all()


def test_shards_are_even_gapless_and_computable(spark):
    texts = odd_texts()
    docs = documents(spark, texts, ids=[None, 5, 5, *range(3, len(texts))])
    out = into_shards(docs, 7, ["doc_id", "text"]).collect()
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = into_shards(docs.repartition(5), 7, ["doc_id", "text"]).collect()
    place = lambda rows: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in rows)
    assert place(out) == place(again)
    # the last row in key order is found by computation alone
    last = max((r for r in out if r.doc_id is not None), key=lambda r: r.doc_id)
    position = int(permuted(np.array([len(texts) - 1]), len(texts))[0])
    assert (last.shard, last.slot) == (position % 7, position // 7)


def test_empty_table(spark):
    assert into_shards(documents(spark, []), 7, ["doc_id"]).count() == 0
