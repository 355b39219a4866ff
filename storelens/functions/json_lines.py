"""Strict, typed reading of NDJSON lines held as text.

Lines are parsed once into a VARIANT, so the JSON kind of every field is
known: a STRING field accepts only a JSON string and an INT field only a JSON
integer within the INT range. Spark's JSON reader would turn a number in a
string field into text; these checks keep the declared kinds exact. All of it
runs as built-in expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_line(line: str | Column) -> Column:
    """A line as VARIANT; NULL when it is not exactly one JSON value.

    The parser ignores what follows the first value. Only a single value is still
    JSON both as the one element of an array and as the one field of an object.
    """
    c = F.col(line) if isinstance(line, str) else line
    element = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"line":'), c, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(c))


def is_object(v: Column, line: Column) -> Column:
    """True when the line, parsed by ``parse_line``, is one JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_kind(v: Column, name: str) -> Column:
    """The JSON kind of a field: STRING, BIGINT, DECIMAL(..), VOID (null) ...; NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{_quote(name)}", "variant"))


def _quote(name: str) -> str:
    return name if name.isidentifier() else f'["{name}"]'


def field_ok(v: Column, name: str, dtype: T.DataType, int_range: bool = True) -> Column:
    """True when a field is absent, null, or of its declared kind.

    With ``int_range``, an INT field must also fit the INT range.
    """
    kind = field_kind(v, name)
    if isinstance(dtype, T.StringType):
        good = kind == "STRING"
    elif isinstance(dtype, T.IntegerType):
        good = kind.isin(*INTEGER_KINDS)
        if not int_range:  # integers beyond 64 bits are held as decimals
            good = good | kind.rlike(r"^DECIMAL\([0-9]+, ?0\)\z")
        else:
            good = good & field_value(v, name, dtype).isNotNull()
    else:
        raise TypeError(f"unsupported field type {dtype}")
    return kind.isNull() | (kind == "VOID") | good


def field_value(v: Column, name: str, dtype: T.DataType) -> Column:
    """A field's value when it has its declared kind, else NULL."""
    path = f"$.{_quote(name)}"
    kind = field_kind(v, name)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(dtype, T.IntegerType):
        return F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(v, path, "int"))
    raise TypeError(f"unsupported field type {dtype}")


def typed_fields(v: Column, line: Column, schema: T.StructType) -> list[Column]:
    """The declared fields of a parsed line, each NULL when absent or of the wrong kind.

    ``v`` is the line parsed by :func:`parse_line` (computed once in a
    projection). A line that is not a JSON object gives NULL in every field.
    """
    obj = is_object(v, line)
    return [F.when(obj, field_value(v, f.name, f.dataType)).alias(f.name) for f in schema.fields]


def first_bad_field_kind(v: Column, schema: T.StructType, int_range: bool = True) -> Column:
    """True when some declared field holds a value of another kind."""
    bad = F.lit(False)
    for f in schema.fields:
        bad = bad | ~field_ok(v, f.name, f.dataType, int_range)
    return bad


def is_blank(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")
