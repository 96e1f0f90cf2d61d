"""Plain-Python statements of the JSON rules, used as brute-force checks."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from dayledger.sources.schemas import BOOLEAN_SALE_FIELDS, NUMERIC_SALE_FIELDS, SALE_FIELDS

_SPACE = " \t\n\r\x0b\x0c"
_NUMBER_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


class NumberText(str):
    """A JSON number, kept as its text."""


def _reject_constant(name):
    raise ValueError(name)


def loads(text: str):
    return json.loads(
        text, parse_int=NumberText, parse_float=NumberText, parse_constant=_reject_constant
    )


def _decimal(text: str):
    with localcontext() as ctx:
        ctx.prec = 80
        try:
            d = Decimal(text.strip())
            q = d.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
    return q if len(q.as_tuple().digits) <= 38 else None


def judge_line(line: str):
    """(reason, record) for one raw sale line; reason None when accepted."""
    text = line.strip(_SPACE)
    try:
        value = loads(text)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(value, dict):
        return "malformed", None
    if set(value) - set(SALE_FIELDS):
        return "unknown_field", None
    record = {}
    for name in SALE_FIELDS:
        v = value.get(name)
        if v is None:
            record[name] = None
        elif name in NUMERIC_SALE_FIELDS:
            if isinstance(v, NumberText) or (isinstance(v, str) and _NUMBER_TEXT.match(v)):
                d = _decimal(v)
                if d is None:
                    return "wrong_type", None
                record[name] = d
            else:
                return "wrong_type", None
        elif name in BOOLEAN_SALE_FIELDS:
            if not isinstance(v, bool):
                return "wrong_type", None
            record[name] = v
        else:
            if not isinstance(v, str):
                return "wrong_type", None
            record[name] = str(v)
    return None, record


def launches(body: str):
    """Launch names of a valid feed document, or None when it is invalid."""
    try:
        value = loads(body.strip(_SPACE))
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict) or not isinstance(value.get("launches"), list):
        return None
    names = []
    for item in value["launches"]:
        if not isinstance(item, dict):
            return None
        name = item.get("name")
        if not isinstance(name, str) or isinstance(name, NumberText):
            return None
        names.append(str(name))
    return names
