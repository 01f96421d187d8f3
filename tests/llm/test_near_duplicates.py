import random

import numpy as np
import pytest
import xxhash

from eventlens.llm import tables
from eventlens.llm.components import components
from eventlens.llm.embeddings import near_duplicate_vectors
from eventlens.llm.simhash import close_links, fingerprint, near_duplicates
from tests.llm.rows import documents, odd_texts


def by_search(nodes, linked):
    """Component (smallest reachable node) of each node, by walking over all pairs."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        todo = [start]
        found[start] = start
        while todo:
            a = todo.pop()
            for b in nodes:
                if b not in found and linked(a, b):
                    found[b] = start
                    todo.append(b)
    return found


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_all_pairs(spark):
    texts = odd_texts()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert all(fingerprint(t) == prints[i] for i, t in enumerate(texts))
    want = by_search(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(set(want.values())) < len(texts)


def test_rows_without_id_and_repeated_ids(spark):
    rows = near_duplicates(documents(spark, ["a b c d", "a b c d", "x y", "q r s"], ids=[None, 4, None, 4])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [
        ("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre}
    while len(prints) < 400:  # all within a few bits, so they share most buckets
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    monkeypatch.setattr(tables.meeting_cells, "__defaults__", (40,))
    links = close_links(spark.createDataFrame(list(zip(signed, range(400), strict=True)), "fingerprint long, node long"))
    found = {r.node: r.component for r in components(links).collect()}
    want = by_search(range(400), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: found.get(n, n) for n in range(400)} == want
    assert links.count() < 400 * 30


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(200, 260)}}


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(tables.meeting_cells, "__defaults__", (16,))
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 32))
    spread = 0.4 * rng.random((400, 1)) / np.sqrt(32) * np.linalg.norm(base, axis=1).mean()
    vectors = [*(base[rng.integers(0, 40, 400)] + spread * rng.normal(size=(400, 32))).astype(np.float32).tolist()]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0]]
    n = len(vectors)
    rows = near_duplicate_vectors(spark.createDataFrame(
        [(i, v, 1) for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<float>, links int")).collect()
    x = np.array(vectors, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    degree = linked.sum(axis=1) - 1
    got = {r.vec_id: r for r in rows}
    assert len(rows) == n + len(odd)
    found = np.array([got[i].n_links for i in range(n)])
    assert (found <= degree).all() and found.sum() >= 0.97 * degree.sum() > 0
    assert [got[i].n_links for i in range(n - 4, n - 1)] == [found[0]] * 3
    component = by_search(range(n), lambda a, b: linked[a, b])
    assert np.mean([got[i].component_id == component[i] for i in range(n)]) > 0.97
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, n + len(odd)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


@pytest.mark.parametrize("common", [0.0, 0.5, 0.8])
def test_links_just_above_the_threshold_are_found(spark, common):
    """Pairs at a cosine of 0.90 to 0.92, among vectors whose mean has the squared length ``common``."""
    rng = np.random.default_rng(11)
    a, b = rng.normal(size=(2, 600, 63))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = (rng.uniform(0.901, 0.919, (600, 1)) - common) / (1 - common)
    own = np.sqrt(1 - common) * np.concatenate([a, near * a + np.sqrt(1 - near ** 2) * b])
    x = np.concatenate([own, np.full((1200, 1), np.sqrt(common))], axis=1)
    degree = (x @ x.T >= 0.9).sum(axis=1) - 1
    rows = near_duplicate_vectors(spark.createDataFrame(
        list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()
    assert sum(r.n_links for r in rows) >= 0.95 * degree.sum() >= 0.95 * 1200
    assert all(r.n_links <= degree[r.vec_id] for r in rows)


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(300, 16)).tolist(), [1.0, 2.0], [1.0, 2.1], [2.0, -1.0], [3.0], [5.0], [-3.0],
               *rng.normal(size=(3, 400)).tolist()]
    vectors += vectors[-1:] + [[*vectors[0], 0.0]]
    rows = near_duplicate_vectors(spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    groups = {r.vec_id: (r.n_links, r.component_id) for r in rows if r.vec_id >= 300}
    assert groups == {300: (1, 300), 301: (1, 300), 302: (0, 302), 303: (1, 303), 304: (1, 303), 305: (0, 305),
                      306: (0, 306), 307: (0, 307), 308: (1, 308), 309: (1, 308), 310: (0, 310)}


def test_no_usable_vector(spark):
    rows = near_duplicate_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 1, True)]
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
