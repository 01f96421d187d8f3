"""Product names, as a column expression and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Product names by id 0, 1, 2: cake, flowers, fresh food.
GOODS_NAMES = ["蛋糕", "鲜花", "生鲜"]
SQL_FUNCTION = "goods_name"


def goods_name(goods_id: Column, names: list[str] | None = None) -> Column:
    """Name of a product id (0-based); NULL for NULL, negative or unknown ids."""
    return F.get(F.array(*[F.lit(n) for n in (names or GOODS_NAMES)]), goods_id.cast("int"))


def register_goods_name(spark: SparkSession, name: str = SQL_FUNCTION,
                        names: list[str] | None = None) -> str:
    """Register ``name(id INT) -> STRING`` for SQL, batch and streaming queries alike.

    It is a SQL function whose body is a native expression, so calls stay in
    generated code (no Python worker).
    """
    literals = ", ".join("'" + n.replace("'", "''") + "'" for n in (names or GOODS_NAMES))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id INT) RETURNS STRING "
              f"RETURN get(array({literals}), id)")
    return name
