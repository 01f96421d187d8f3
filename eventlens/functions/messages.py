"""Decoders for the three message topics: orders, case reports, country messages.

Each decoder returns the input columns plus typed fields and a ``reject``
column holding the reason a message cannot be used (NULL when it decodes), so
one parse feeds both the good output and the quarantine table.  Decoding runs
in stages - parse once, read each field's text once, then type it - so that
no expression is evaluated more than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.functions.timefmt import parse_event_time

# Reject reasons, in the order they are tested.
NOT_JSON = "not_json"
BAD_ID = "bad_id"
NO_GOODS = "no_goods"
BAD_TIME = "bad_time"
MISSING_FIELD = "missing_field"


def _parsed(df: DataFrame, column: str) -> DataFrame:
    return J.with_object(df, F.col(column)).withColumn("_obj", F.col("_json").isNotNull())


def _strict_ints(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """For each field: ``_t_<f>`` text, ``<f>`` typed value (NULL if bad), ``_ok_<f>``."""
    p = F.col("_json")
    df = df.withColumns({f"_t_{f}": F.when(F.col("_obj"), J.field_text(p, f)) for f in fields})
    # a JSON number counts only when written as an integer (1.0 and 1e2 do not)
    df = df.withColumns({f"_k_{f}": F.when(F.col(f"_t_{f}").isNotNull(), J.field_type(p, f))
                         for f in fields})
    df = df.withColumns({f"_v_{f}": F.col(f"_t_{f}").try_cast(t) for f, t in fields.items()})
    oks = {f"_ok_{f}": F.col(f"_t_{f}").isNull() | (
        F.col(f"_k_{f}").isin("BIGINT", "STRING") & F.col(f"_t_{f}").rlike(J.INTEGER_TEXT)
        & F.col(f"_v_{f}").isNotNull())
        for f in fields}
    df = df.withColumns(oks)
    return df.withColumns({f: F.when(F.col(f"_ok_{f}"), F.col(f"_v_{f}")) for f in fields})


def decode_orders(records: DataFrame, column: str = "value") -> DataFrame:
    """Order messages -> ``payTime, orderId, goodsId, userId, amount, address, rt``.

    Integers accept a JSON integer or a string holding only an integer.
    ``amount`` is read exactly as ``decimal(23,10)``.  ``rt`` is the event time
    parsed from ``payTime`` when it is a JSON string.  ``reject`` is
    ``not_json``, ``bad_id``, ``no_goods`` or ``bad_time`` (first match wins),
    else NULL; ``ids_ok`` tells whether the three ids decode and ``goods_ok``
    whether ``goodsId`` does (for jobs that need less than a valid order).
    """
    p = F.col("_json")
    df = _parsed(records, column)
    df = _strict_ints(df, {"orderId": "bigint", "goodsId": "int", "userId": "int"})
    df = df.withColumns({
        "_pay_kind": F.when(F.col("_obj"), J.field_type(p, "payTime")),
        "payTime": F.when(F.col("_obj"), J.field_text(p, "payTime")),
        "amount": F.when(F.col("_obj"), J.field_decimal(p, "amount", 23, 10)),
        "address": F.when(F.col("_obj"), J.field_text(p, "address")),
    })
    df = df.withColumn("payTimeString", F.when(F.col("_pay_kind") == "STRING", F.col("payTime")))
    # only a JSON string can match the time pattern, so the text of any type is parsed
    df = df.withColumn("rt", parse_event_time(F.col("payTime")))
    ids_ok = F.col("_ok_orderId") & F.col("_ok_goodsId") & F.col("_ok_userId")
    df = df.withColumns({
        "is_object": F.col("_obj"),
        "ids_ok": F.col("_obj") & ids_ok,
        "goods_ok": F.col("_obj") & F.col("_ok_goodsId"),
        "reject": (F.when(~F.col("_obj"), F.lit(NOT_JSON))
                   .when(~ids_ok, F.lit(BAD_ID))
                   .when(F.col("goodsId").isNull(), F.lit(NO_GOODS))
                   .when(F.col("rt").isNull(), F.lit(BAD_TIME))),
    })
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def decode_cases(records: DataFrame, column: str = "value") -> DataFrame:
    """Case reports -> ``city_code, count, timestamp`` with lenient coercion.

    ``city_code`` is the field's text (a JSON null gives ``'null'``); ``count``
    and ``timestamp`` are coerced (numbers and numeric text to their integer
    part, booleans to 1/0, anything else to 0).  ``reject`` is ``not_json`` or
    ``missing_field`` (any of the three fields absent), else NULL.
    """
    p = F.col("_json")
    df = _parsed(records, column)
    df = df.withColumns({f"_v_{f}": F.when(F.col("_obj"), J.field_variant(p, f))
                         for f in ("city_code", "count", "timestamp")})
    present = (F.col("_v_city_code").isNotNull() & F.col("_v_count").isNotNull()
               & F.col("_v_timestamp").isNotNull())
    df = df.withColumn("_ok", F.col("_obj") & present)
    city = F.when(F.call_function("is_variant_null", F.col("_v_city_code")), F.lit("null")) \
        .otherwise(F.call_function("try_variant_get", F.col("_v_city_code"), F.lit("$"),
                                   F.lit("string")))
    df = df.withColumns({
        "city_code": F.when(F.col("_ok"), city),
        "count": F.when(F.col("_ok"), J.lenient_integer_of(F.col("_v_count"), "int")),
        "timestamp": F.when(F.col("_ok"), J.lenient_integer_of(F.col("_v_timestamp"), "bigint")),
        "reject": F.when(~F.col("_obj"), F.lit(NOT_JSON)).when(~F.col("_ok"),
                                                               F.lit(MISSING_FIELD)),
    })
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def decode_countries(records: DataFrame, column: str = "value") -> DataFrame:
    """Country messages -> ``country_id bigint, country_msg string``.

    ``country_id`` accepts a plain or quoted integer and is required;
    ``country_msg`` is kept as written (NULL when missing or null).
    ``reject`` is ``not_json`` or ``bad_id``, else NULL.
    """
    df = _strict_ints(_parsed(records, column), {"country_id": "bigint"})
    df = df.withColumns({
        "country_msg": F.when(F.col("_obj"), J.field_text(F.col("_json"), "country_msg")),
        "reject": F.when(~F.col("_obj"), F.lit(NOT_JSON)).when(
            ~F.col("_ok_country_id") | F.col("country_id").isNull(), F.lit(BAD_ID)),
    })
    return df.drop(*[c for c in df.columns if c.startswith("_")])
