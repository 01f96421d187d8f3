"""Rule tables and rule enrichment of a change stream.

Rules arrive as ``(key, code, seq)`` updates.  The rule table holds, per key,
the code of the latest update, with fixed overrides for some keys (key ``BJ``
always maps to 8 once any ``BJ`` rule arrived).  Facts are enriched either
against the final table (a lookup join) or as of their own arrival, seeing
only earlier rules (a keyed prefix scan over facts and rules together).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup_join
from eventlens.operators.scan import DEFAULT_ROWS_PER_CHUNK, Scan, keyed_scan

# Fixed rule overrides: key BJ is always stored with code 8.
DEFAULT_OVERRIDES = {"BJ": 8}


def _overridden(key: Column, code: Column, overrides: dict[str, int]) -> Column:
    out = code
    for k, v in overrides.items():
        out = F.when(key == F.lit(k), F.lit(v)).otherwise(out)
    return out.cast("int")


def rule_table(rules: DataFrame, key: str = "area_key", code: str = "code", order: str = "seq",
               overrides: dict[str, int] | None = None) -> DataFrame:
    """One row per key: the code of its latest rule, overrides applied; nothing is deleted."""
    ov = DEFAULT_OVERRIDES if overrides is None else overrides
    latest = rules.groupBy(key).agg(F.max_by(code, order).alias(code))
    return latest.select(key, _overridden(F.col(key), F.col(code), ov).alias(code))


def enrich_latest(facts: DataFrame, table: DataFrame, key: str = "area_key",
                  code: str = "code") -> DataFrame:
    """Each fact with the final table's code for its key (NULL without a rule)."""
    return lookup_join(facts, table.select(key, code), [key], "left")


def enrich_as_of(facts: DataFrame, rules: DataFrame, key: str = "area_key", code: str = "code",
                 order: str = "seq", overrides: dict[str, int] | None = None,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each fact with the code its key had when the fact arrived.

    Facts and rules share one arrival clock.  Both are merged into one
    sequence per key; for a fact, the latest rule before it is the last
    non-NULL rule code in the key's prefix.  Later rules never revise an
    earlier fact.  Repeated fact copies (equal ``order``) count once.
    """
    merged = with_rules(facts, rules, key, code, order, overrides)
    return codes_as_of(merged, None, key, code, order, rows_per_chunk).where("not _is_rule").select(
        *facts.columns, code)


def with_rules(facts: DataFrame, rules: DataFrame, key: str = "area_key", code: str = "code",
               order: str = "seq", overrides: dict[str, int] | None = None) -> DataFrame:
    """Facts and rules (``_is_rule``) as one table or stream."""
    ov = DEFAULT_OVERRIDES if overrides is None else overrides
    f = facts.withColumn("_is_rule", F.lit(False)).withColumn("_rule_code", F.lit(None).cast("int"))
    r = rules.select(F.col(key), F.col(order),
                     _overridden(F.col(key), F.col(code), ov).alias("_rule_code")).withColumn(
        "_is_rule", F.lit(True))
    for c in facts.columns:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    return f.unionByName(r.select(*f.columns))


def codes_as_of(merged: DataFrame, carried: DataFrame | None = None, key: str = "area_key", code: str = "code",
                order: str = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each row of :func:`with_rules` with its key's current code; ``carried`` is the rule table before them."""
    return keyed_scan(merged, [key], order, [Scan(code, "last", F.col("_rule_code"))],
                      rows_per_chunk=rows_per_chunk, dedup_on=[order, "_is_rule"],
                      carried=carried)
