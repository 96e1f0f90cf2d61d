"""Conforming raw JSON sale lines to the typed 16-column sale table.

A line, ignoring surrounding white space, must be one JSON object whose keys
are all sale fields. Each value must be JSON null or:

* string fields: a string, or a number (kept as its JSON text);
* ``newly_built``: true or false;
* ``price`` and ``transfer_date``: a number, or a string holding a number,
  stored as decimal(38,9) with every digit kept.

Missing keys give NULL. Everything else is rejected with the first reason
that applies: ``malformed``, ``unknown_field`` or ``wrong_type``. Both the
checks and the decoding are Spark JSON/variant expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions import json as J
from dayledger.sources import schemas

NUMERIC_TYPE = "decimal(38,9)"
REASONS = ["malformed", "unknown_field", "wrong_type"]


def _number_text(line: Column, name: str) -> Column:
    """The JSON text of a number given for field ``name``."""
    pattern = '"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def _verdict(key: Column, value: Column) -> Column:
    """0 when a field's value is acceptable, 1 for a wrong type, 2 for an
    unknown field (checked first, so an unknown field's value is never
    examined)."""
    k = J.kind(value)
    numeric_ok = k.isin("number", "string") & F.try_variant_get(value, "$", NUMERIC_TYPE).isNotNull()
    fine = k == "null"
    return (
        F.when(~key.isin(*schemas.SALE_FIELDS), 2)
        .when(key.isin(*schemas.NUMERIC_SALE_FIELDS), F.when(fine | numeric_ok, 0).otherwise(1))
        .when(key.isin(*schemas.BOOLEAN_SALE_FIELDS), F.when(fine | (k == "boolean"), 0).otherwise(1))
        .otherwise(F.when(fine | k.isin("string", "number"), 0).otherwise(1))
    )


def field_values(text: Column) -> Column:
    """The top-level fields of stripped text as map<string, variant>; NULL
    unless the text is exactly one JSON object."""
    return F.try_variant_get(J.single_object(text), "$", "map<string,variant>")


def reason_of(text: Column) -> Column:
    """Reject reason of stripped text, or NULL when the line is accepted.

    One expression that parses the text once: optimizer rewrites such as
    filter pushdown may copy it, but never multiply the parsing per field.
    """
    verdicts = F.map_values(F.transform_values(field_values(text), _verdict))
    # 0 for an accepted line (also an empty object), 3 when there is no object.
    score = F.coalesce(F.array_max(F.concat(F.array(F.lit(0)), verdicts)), F.lit(3))
    reasons = F.create_map(
        F.lit(1), F.lit("wrong_type"), F.lit(2), F.lit("unknown_field"), F.lit(3), F.lit("malformed")
    )
    return F.try_element_at(reasons, score)


def judge_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the stripped ``_text`` and ``reason`` (NULL when accepted)."""
    base = list(lines.columns)
    step = lines.select(*base, J.strip_space(F.col(line)).alias("_text"))
    return step.select(*base, "_text", reason_of(F.col("_text")).alias("reason"))


def accepted_records(judged: DataFrame) -> DataFrame:
    """The typed 16 columns of the accepted lines.

    A string field given as a JSON number keeps the number's text, read
    straight after its key in the line: in an accepted line every value is
    a scalar and quotes inside strings are escaped, so the key pattern can
    only match the key itself.
    """
    ok = judged.where(F.col("reason").isNull())
    as_text = ", ".join(f"{n} string" for n in schemas.NUMERIC_SALE_FIELDS)
    decoded = ok.select(
        "_text",
        F.from_json("_text", schemas.TYPED_SALES, {"mode": "PERMISSIVE"}).alias("record"),
        F.from_json("_text", as_text, {"mode": "PERMISSIVE"}).alias("texts"),
    )
    cols = []
    for f in schemas.TYPED_SALES.fields:
        value = F.col(f"record.{f.name}")
        if f.name in schemas.STRING_SALE_FIELDS:
            value = F.coalesce(_number_text(F.col("_text"), f.name), value)
        elif f.name in schemas.NUMERIC_SALE_FIELDS:
            # A number inside a string may carry surrounding spaces, which the
            # JSON decimal reader refuses but the string-to-decimal cast trims.
            value = F.coalesce(value, F.col(f"texts.{f.name}").try_cast(NUMERIC_TYPE))
        cols.append(value.cast(f.dataType).alias(f.name))
    return decoded.select(*cols)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return judged.where(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "reason"
    )


def load_report(judged: DataFrame) -> DataFrame:
    """Per ``source_file``: its lines, how many were accepted and how many rejected for
    each reason, and the number of its first rejected line."""
    reason = F.col("reason")
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(F.coalesce(reason == name, F.lit(False))).alias(name) for name in REASONS],
        F.min(F.when(reason.isNotNull(), F.col("line_no"))).alias("first_reject_line_no"),
    )
