"""Reading a rate out of a nested rate document.

A document's ``rates`` column maps an ISO day to a map of currency code to
rate. The day key is matched exactly; the currency is matched after
upper-casing both the caller's code and the document's keys, since a few
documents write their codes in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_at(rates: Column | str, day_key: Column | str, currency: str) -> Column:
    """``rates[day_key][currency]``; NULL when the day or currency is absent."""
    r = F.col(rates) if isinstance(rates, str) else rates
    key = F.col(day_key) if isinstance(day_key, str) else day_key
    code = currency.upper()
    day_rates = F.try_element_at(r, key)
    exact = F.try_element_at(day_rates, F.lit(code))
    folded = F.try_element_at(
        F.map_values(F.map_filter(day_rates, lambda k, v: F.upper(k) == F.lit(code))),
        F.lit(1),
    )
    return F.coalesce(exact, folded)
