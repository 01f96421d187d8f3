"""Functions that users bring along: aggregates that merge, and table functions in SQL."""

import random

import pytest

from eventlens.functions.traces import register_stack_frames
from eventlens.operators.custom import merged_aggregate
from eventlens.operators.falls import DeepestFall
from tests.oracle import diff


def deepest(rows):
    """By trying all stretches."""
    found = [(-sum(d for _, d in rows[i:j + 1]), -i, -j) for i in range(len(rows)) for j in range(i, len(rows))]
    fall, i, j = max(found, default=(0, 0, 0))
    return (rows[-i][0], rows[-j][0], i - j + 1, fall) if fall > 0 else None


def test_deepest_fall_however_rows_are_cut():
    rng, fold = random.Random(6), DeepestFall()
    assert deepest([(1, 5), (2, -3), (3, 1), (4, -4), (5, 9), (6, -6)]) == (2, 4, 3, 6)
    for _ in range(400):
        rows = [(10 * i, rng.randint(-3, 3)) for i in range(rng.randint(0, 12))]
        cuts = sorted(rng.choices(range(len(rows) + 1), k=3))
        parts = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            parts.append(fold.create())
            for row in rows[a:b]:
                parts[-1] = fold.add(parts[-1], row)
        a, b, c, d = parts
        assert fold.result(fold.merge(fold.merge(a, b), fold.merge(c, d))) == deepest(rows)


class Joined:
    """Values in order, as text: shows any row that is lost, doubled or misplaced."""

    schema = "text string, n int"

    def create(self):
        return []

    def add(self, state, row):
        return [*state, row[0]]

    def merge(self, a, b):
        return a + b

    def result(self, state):
        return None if state == ["drop"] else (",".join(state), len(state))


def test_any_aggregate_over_a_busy_key(spark):
    rows = [("a", i, f"v{i}") for i in range(3000)] + [(None, 2, "x"), (None, 1, "y"), ("b", 1, "drop"), ("c", 1, "z")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, at long, v string").repartition(8)
    got = {r.k: (r.text, r.n) for r in merged_aggregate(df, "k", ["v"], ["at"], Joined()).collect()}
    assert got == {"a": (",".join(f"v{i}" for i in range(3000)), 3000), None: ("y,x", 2), "c": ("z", 1)}


def test_stack_frames_in_sql(spark):
    # made-up log text
    text = ["boom\n\tat a.B.run(B.java:12)\r\n  at x.<init>(Y:007)\nat late (Z:1)\nat a.B.run(B.java:12)", "at a(b:1) ", None, ""]
    spark.createDataFrame(list(enumerate(text)), "id int, value string").createOrReplaceTempView("traces_of_test")
    name = register_stack_frames(spark, "frames_of_test")
    rows = spark.sql(f"SELECT id, method, file, line FROM traces_of_test, LATERAL {name}(value)").collect()
    assert sorted(tuple(r) for r in rows) == [(0, "a.B.run", "B.java", 12), (0, "a.B.run", "B.java", 12), (0, "x.<init>", "Y", 7)]
