"""Small made-up documents for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, component_id string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, ids=None, sources=None):
    """The columns of a document table, and two whose names clash with results."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = sources or [f"s{i % 3}" if i % 5 else None for i in range(len(texts))]
    return spark.createDataFrame(
        [(i, t, None, s, None, "x", None) for i, t, s in zip(ids, texts, sources, strict=True)], SCHEMA)


def odd_texts(seed=1):
    """Plain texts, copies, near copies, null, empty, blank, one word, one very long text."""
    rng = random.Random(seed)
    plain = [words(rng, rng.randint(3, 80)) for _ in range(60)]
    near = [plain[0] + " tail", plain[1].replace("a", "A"), plain[2].replace(" ", "\n")]
    return [*plain, *plain[:5], *plain[:5], *near, None, None, "", " \t\n", "word", "word", "É　é", words(rng, 20_000)]
