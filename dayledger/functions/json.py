"""JSON checks on text columns, evaluated by Spark's own JSON and variant
expressions (no Python per row).

``try_parse_json`` accepts a value followed by trailing text, so
:func:`single_json` parses the text inside brackets and checks that it was
consumed whole. A whole document's kind is read from its first character,
which costs far less than deriving a full variant schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around a line or document before it is judged.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


# Leading letters of a variant's type name, and the kind they denote.
_TYPE_PREFIX_KINDS = {"OB": "object", "AR": "array", "ST": "string", "BO": "boolean", "VO": "null"}


def kind(v: Column) -> Column:
    """Kind of a variant value (object, array, string, boolean, null,
    number); NULL when the value is absent. Meant for scalar-sized values:
    the type name of an object or array covers all of its contents.

    The type name is computed once and mapped with one lookup, since lambda
    bodies (where this is mostly used) are evaluated without common
    subexpression elimination.
    """
    prefixes = F.create_map(*[F.lit(x) for kv in _TYPE_PREFIX_KINDS.items() for x in kv])
    prefix = F.substring(F.schema_of_variant(v), 1, 2)
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(prefixes, prefix), F.lit("number")))


def field(v: Column, name: str) -> Column:
    """The variant at top-level key ``name``; NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


# Shorter text always fits in a variant.
_SURELY_FITS = 16 << 20


def _parsed(text: Column) -> Column:
    """The text's first JSON value; NULL if there is none. Fails for a value that is
    valid but too large for a variant, which the parser alone would call invalid."""
    valid = (F.octet_length(text) > _SURELY_FITS) & F.get_json_object(text, "$").isNotNull()
    too_large = F.raise_error(F.lit("a JSON document is valid but too large to be read")).cast("variant")
    return F.coalesce(F.try_parse_json(text), F.when(valid, too_large))


def single_json(stripped: Column) -> Column:
    """The one JSON value held by already-stripped text, as a variant.

    NULL when the text is not exactly one JSON value (blank, truncated,
    several values, trailing text). The parser stops at the first complete
    value, so the text is parsed wrapped as ``[text]`` (one element, and the
    text ends the way that element's kind ends). A ``]`` inside the text
    could close that wrapper early, so such text is parsed once more as
    ``[text,0]``, which holds two elements only if the text was consumed
    whole.
    """
    wrapped = _parsed(F.concat(F.lit("["), stripped, F.lit("]")))
    only = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    first, last = F.substring(stripped, 1, 1), F.substring(stripped, -1, 1)
    ends_right = (
        F.when(first == "{", last == "}")
        .when(first == "[", last == "]")
        .when(first == '"', last == '"')
        .when(first.isin("t", "f", "n"), last.isin("e", "l"))
        .otherwise(last.rlike("[0-9]"))
    )
    sentinel = _parsed(F.concat(F.lit("["), stripped, F.lit(",0]")))
    consumed_whole = F.try_variant_get(sentinel, "$[1]", "variant").isNotNull() & F.try_variant_get(
        sentinel, "$[2]", "variant"
    ).isNull()
    whole = ~stripped.contains("]") | consumed_whole
    return F.when(second.isNull() & ends_right & whole, only)


def single_object(stripped: Column) -> Column:
    """The one JSON object held by stripped text, else NULL."""
    return F.when(F.substring(stripped, 1, 1) == "{", single_json(stripped))
