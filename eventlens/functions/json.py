"""JSON message decoding as native column expressions.

A message is parsed into a VARIANT (``try_parse_json``); fields are then read from the
binary variant without re-parsing the text.  A message counts as a JSON object only when its
trimmed text starts with ``{`` and ends with ``}``, and it parses both as the only element of
an array and as a field: the parser alone would accept further text after the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse(text: Column) -> Column:
    """VARIANT of the text, NULL when it is not valid JSON."""
    return F.call_function("try_parse_json", text)


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row however often it is used later.

    The optimiser would copy the expression of an ordinary column into every column and filter
    that is built on it.  It doesn't look through a generator, here one that gives one row.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_object(df: DataFrame, text: Column) -> DataFrame:
    """``df`` with ``_json``, the VARIANT of ``text`` if that is exactly one JSON object (else NULL)."""
    stripped = F.btrim(text, F.lit(" \t\n\r"))
    braced = stripped.startswith("{") & stripped.endswith("}")
    df = computed_once(df, {
        "_list": F.when(braced, parse(F.concat(F.lit("["), text, F.lit("]")))),
        "_field": F.when(braced, parse(F.concat(F.lit('{"m":'), text, F.lit("}")))).isNotNull()})
    item = [F.call_function("try_variant_get", F.col("_list"), F.lit(f"$[{i}]"), F.lit("variant")) for i in (0, 1)]
    return computed_once(df, {"_json": F.when(F.col("_field") & item[1].isNull(), item[0])}).drop("_list", "_field")


def path(field: str) -> str:
    """JSONPath of a top-level field, quoted so that any name works."""
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field_variant(parsed: Column, field: str) -> Column:
    """The field as a VARIANT; SQL NULL when missing, a variant null for JSON null."""
    return F.call_function("try_variant_get", parsed, F.lit(path(field)), F.lit("variant"))


def field_present(parsed: Column, field: str) -> Column:
    """True when the object has the field, JSON null included."""
    return field_variant(parsed, field).isNotNull()


def field_is_null(parsed: Column, field: str) -> Column:
    """True when the field is missing or JSON null."""
    v = field_variant(parsed, field)
    return v.isNull() | F.call_function("is_variant_null", v)


def field_type(parsed: Column, field: str) -> Column:
    """Type name of the field value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>."""
    return F.call_function("schema_of_variant", field_variant(parsed, field))


def field_text(parsed: Column, field: str) -> Column:
    """The field as text: strings unchanged, numbers and booleans as written; NULL for null/missing."""
    return F.call_function("try_variant_get", parsed, F.lit(path(field)), F.lit("string"))


def field_string(parsed: Column, field: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(field_type(parsed, field) == "STRING", field_text(parsed, field))


def field_decimal(parsed: Column, field: str, precision: int = 23, scale: int = 10) -> Column:
    """A JSON number as an exact decimal (the variant keeps decimals unrounded)."""
    return F.call_function("try_variant_get", parsed, F.lit(path(field)),
                           F.lit(f"decimal({precision},{scale})"))


def lenient_integer_of(value: Column, sql_type: str = "bigint") -> Column:
    """Coerce a VARIANT to an integer the way a forgiving JSON reader does.

    A number gives its integer part; a string holding a number gives that
    number's integer part; ``true`` is 1 and ``false`` 0; JSON null, other
    text, objects and arrays give 0.  Missing fields give NULL (callers reject).
    """
    kind = F.call_function("schema_of_variant", value)
    text = F.call_function("try_variant_get", value, F.lit("$"), F.lit("string"))
    as_number = F.call_function("try_variant_get", value, F.lit("$"), F.lit(sql_type))
    # through a decimal, which holds every long exactly
    from_text = F.when(text.rlike(NUMBER_TEXT), text.try_cast("decimal(38,18)"))
    coerced = (
        F.when(kind == "BOOLEAN", F.when(text == "true", F.lit(1)).otherwise(F.lit(0)).cast(sql_type))
        .when(kind == "STRING", from_text.try_cast(sql_type))
        .when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), as_number)
    )
    return F.when(value.isNotNull(), F.coalesce(coerced, F.lit(0).cast(sql_type)))
