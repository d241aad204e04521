"""Decoding raw JSON request bodies with strict typing.

A body is accepted only when it is exactly one complete JSON object.  Spark's
JSON readers stop after the first value and ignore trailing text, so the body's
structural skeleton (strings and numbers collapsed to ``0``, blanks removed) is
compared in length with the skeleton of the parsed value; trailing garbage or a
second value makes them differ.  The object is read as a map of variants: a
repeated key keeps all its values and the last one counts, and the variant's type
tells a quoted number or a boolean from a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_LITERAL = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_JSON_BLANKS = r"[ \t\r\n]+"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _skeleton(text: Column) -> Column:
    # Strings and numbers look alike, because a number beyond a double's range is written back as a string.
    out = F.regexp_replace(text, _STRING_LITERAL, "0")
    out = F.regexp_replace(out, _NUMBER_LITERAL, "0")
    return F.regexp_replace(out, _JSON_BLANKS, "")


def object_or_null(body: Column, parsed: Column) -> Column:
    """``parsed`` (a map read from ``body``) when the body is exactly one JSON object, else null."""
    complete = F.length(_skeleton(body)) == F.length(_skeleton(F.to_json(parsed)))
    return F.when(parsed.isNotNull() & complete, parsed)


def parse_objects(df, keep: list[str], body: str = "body", keys: tuple[str, ...] = ()):
    """Add ``_v`` (the body as one JSON object, else null) and ``_k_<key>`` field kinds.

    Parsing and the structural check run once per row, behind generators,
    however many later expressions and pushed-down filters read the result.
    """
    from lectio.operators.common import materialize
    parsed = materialize(df, [*keep, body], {"_p": F.from_json(F.col(body), "map<string,variant>")})
    checked = materialize(parsed, keep, {"_v": object_or_null(F.col(body), F.col("_p"))})
    return materialize(checked, keep, {"_v": F.col("_v"),
                                       **{f"_k_{k}": field_kind(F.col("_v"), k) for k in keys}})


def field(v: Column, key: str) -> Column:
    """The last variant value of ``key`` (SQL null when the key is absent)."""
    return F.try_element_at(F.filter(F.map_entries(v), lambda e: e["key"] == key), F.lit(-1))["value"]


def field_kind(v: Column, key: str) -> Column:
    """'absent', 'null', 'string', 'number' or 'other' for one top-level key."""
    value = field(v, key)
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), "absent")
            .when(F.is_variant_null(value), "null")
            .when(kind == "STRING", "string")
            .when(kind.rlike(_NUMERIC_TYPES), "number")
            .otherwise("other"))


def string_field(v: Column, key: str) -> Column:
    return F.variant_get(field(v, key), "$", "string")


def double_field(v: Column, key: str) -> Column:
    return F.variant_get(field(v, key), "$", "double")
