"""Schemaless JSON as VARIANT, with absent kept apart from JSON ``null``.

``variant_get`` returns SQL NULL for an absent path and a variant holding
JSON null for a present ``null``, which is exactly the distinction the
enforcement rules need.  Paths use bracket notation so any key text works.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounded by optional white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _path(*keys: str) -> str:
    parts = "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)
    return "$" + parts


def wrapped_parse(text: Column) -> Column:
    """Parse ``[text]`` as VARIANT; see :func:`single_value`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def closes_cleanly(text: Column) -> Column:
    """True when ``[text,0]`` is an array of two values.

    The JSON reader stops at the end of the first value and ignores what
    follows, so ``{..}] junk`` inside brackets reads as a one-element array.
    Appending a second element exposes that: a text that closes the bracket
    early yields the same count with or without it.  A text without any
    ``]`` cannot close early, which spares most objects the second pass.
    """
    count = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return (F.instr(text, "]") == 0) | (count == F.lit(2))


def single_value(wrapped: Column, closed: Column) -> Column:
    """The one JSON value of a text, or SQL NULL unless it holds exactly one.

    ``wrapped`` is :func:`wrapped_parse` of the text and ``closed`` is
    :func:`closes_cleanly`.  White space around the value is allowed; any
    other text before or after it, or a second value, is not.
    """
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.variant_get(wrapped, "$[1]", "variant")
    return F.when(closed & second.isNull(), first)


def member(node: Column, *keys: str) -> Column:
    """Child at ``keys``: SQL NULL when absent, a variant (maybe JSON null) otherwise."""
    return F.try_variant_get(node, _path(*keys), "variant")


def is_object(node: Column) -> Column:
    """True for a JSON object, false for anything else, including JSON null."""
    return F.try_variant_get(node, "$", "struct<>").isNotNull()


def kind(node: Column) -> Column:
    """JSON type name: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(node)
    return (
        F.when(node.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def id_text(node: Column, node_kind: Column | None = None) -> Column:
    """Identifier text: Unknown when absent, None for JSON null, strings as
    they are, anything else as compact JSON text.  ``node_kind`` is
    :func:`kind` of the node when already computed."""
    k = node_kind if node_kind is not None else kind(node)
    as_string = F.try_variant_get(node, "$", "string")
    return (
        F.when(k.isNull(), F.lit("Unknown"))
        .when(k == "null", F.lit("None"))
        .when(k == "string", as_string)
        .otherwise(F.to_json(node))
    )


def amount_value(node: Column, absent: float | None = 0.0,
                 node_kind: Column | None = None, check_finite: bool = True) -> Column:
    """Amount as a finite double, or SQL NULL when it does not convert.

    Absent gives ``absent``; JSON numbers convert; true and false give 1.0
    and 0.0; text converts when it is a decimal number with optional sign and
    exponent and surrounding white space.  JSON null, other text, arrays,
    objects and non-finite results do not convert.  With ``check_finite``
    false the caller applies :func:`finite_or_null` in a later projection, so
    the conversion is evaluated once rather than once per test.
    """
    k = node_kind if node_kind is not None else kind(node)
    text = F.try_variant_get(node, "$", "string")
    from_text = F.when(
        F.regexp_like(text, F.lit(NUMERIC_TEXT)),
        F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"),
    )
    value = (
        F.when(k == "number", F.try_variant_get(node, "$", "double"))
        .when(k == "boolean",
              F.when(F.try_variant_get(node, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(k == "string", from_text)
    )
    if not check_finite:
        return value if absent is None else F.when(k.isNull(), F.lit(float(absent))).otherwise(value)
    finite = finite_or_null(value)
    if absent is None:
        return finite
    return F.when(k.isNull(), F.lit(float(absent))).otherwise(finite)


def finite_or_null(value: Column) -> Column:
    """``value`` unless it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
