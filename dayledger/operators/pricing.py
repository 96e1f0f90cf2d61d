"""Currency-converted price statistics.

Sales are paired with every rate document whose ``end_at`` is the sale's UTC
day (an inner join: days without a document drop out, and a day with two
documents counts its sales twice). Each document contributes the rate it
holds for the target currency, read at its own ``end_at`` or at one fixed
rate date. The mean of ``price * rate`` is taken per day and place.

The rate side has one row per document and currency, so it stays small
however many sales there are; its row count is checked before it is
broadcast, and the same check tells whether the currency exists at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions.dates import epoch_to_date, month_start, string_to_date
from dayledger.functions.rates import rate_at
from dayledger.operators.broadcast import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from dayledger.operators.feeds import day_range

PLACE_KEYS = ["county", "district", "city"]
OUTPUT_COLUMNS = ["transfer_date", "county", "district", "city", "currency", "price"]
SORT_KEYS = ["county", "district", "city", "currency", "transfer_date"]


class MissingCurrencyError(ValueError):
    """No rate document holds a usable rate for a requested currency."""


def conversion_rates(
    rate_docs: DataFrame, currency: str = "EUR", rate_date: str | None = None
) -> DataFrame:
    """The flat rate table: one row per document at one target currency.

    ``conversion_rate`` is ``rates[rate_date][currency]``, or
    ``rates[end_at][currency]`` when no rate date is given. ``to`` is the
    currency exactly as the caller wrote it.
    """
    day_key = F.lit(rate_date) if rate_date is not None else F.col("end_at")
    return rate_docs.select(
        F.col("doc_id"),
        F.col("base").alias("from"),
        string_to_date("end_at").alias("date"),
        rate_at("rates", day_key, currency).alias("conversion_rate"),
        F.lit(currency).alias("to"),
    )


def flat_rate_table(rate_docs: DataFrame) -> DataFrame:
    """One row per entry ``rates[d][c]`` of every document, NULL rates kept."""
    days = rate_docs.select(
        "doc_id",
        "base",
        string_to_date("end_at").alias("end_at"),
        F.explode_outer("rates").alias("rate_day", "day_rates"),
    ).where(F.col("rate_day").isNotNull())
    return days.select(
        "doc_id",
        "base",
        "end_at",
        string_to_date("rate_day").alias("rate_date"),
        F.explode("day_rates").alias("currency", "rate"),
    )


def cross_rates(rate_docs: DataFrame) -> DataFrame:
    """Rates between the currencies of each document at its own day, through its base.

    One row per document and ordered pair of currencies, which are written in upper
    case. Of codes that differ only by case the first in code-point order counts.
    Currencies without a rate above 0 and the base itself are left out."""
    code = lambda entry: F.upper(entry["key"])
    entries = F.array_sort(F.map_entries(F.try_element_at("rates", F.col("end_at"))))
    codes = rate_docs.select("doc_id", "base", "end_at", entries.alias("entries"))
    # A document holds one entry a currency, so its arrays stay short.
    firsts = F.transform(
        F.array_distinct(F.transform("entries", code)),
        lambda c: F.struct(c.alias("code"), F.filter("entries", lambda e: code(e) == c)[0]["value"].alias("rate")),
    )
    usable = F.filter(firsts, lambda r: (r["rate"] > 0) & ~r["code"].eqNullSafe(F.upper("base")))
    quoted = codes.select("doc_id", "base", "end_at", usable.alias("quoted"))
    pairs = quoted.select("*", F.explode("quoted").alias("source")).select("*", F.explode("quoted").alias("target"))
    return pairs.where(F.col("source.code") != F.col("target.code")).select(
        "doc_id",
        "base",
        F.col("source.code").alias("from"),
        string_to_date("end_at").alias("date"),
        (F.col("target.rate") / F.col("source.rate")).alias("conversion_rate"),
        F.col("target.code").alias("to"),
    )


@dataclass
class RateSide:
    """Rate rows for one or more currencies, with their checked size."""

    rates: DataFrame  # date, currency, conversion_rate
    rows: int


def prepare_rates(
    rate_docs: DataFrame,
    currencies: list[str],
    rate_date: str | None = None,
    require: bool = True,
) -> RateSide:
    """Build the rate side for ``currencies`` and check it in one small job.

    Raises :class:`MissingCurrencyError` before anything is written when a
    requested currency has no non-null rate in any document.
    """
    per_currency = [
        conversion_rates(rate_docs, c, rate_date).select(
            "date", F.col("to").alias("currency"), "conversion_rate"
        )
        for c in currencies
    ]
    rates = per_currency[0]
    for more in per_currency[1:]:
        rates = rates.unionByName(more)
    stats = rates.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"), F.count("conversion_rate").alias("usable")
    ).collect()
    usable = {r["currency"]: r["usable"] for r in stats}
    if require:
        missing = [c for c in currencies if not usable.get(c)]
        if missing:
            raise MissingCurrencyError(
                f"no rate document holds a rate for {', '.join(missing)}"
            )
    return RateSide(rates=rates, rows=sum(r["rows"] for r in stats))


def sale_days(sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Sales reduced to the columns pricing needs, with their UTC sale day."""
    cols = [epoch_to_date("transfer_date").alias("transfer_date"), *PLACE_KEYS, "price"]
    return sales.select(*cols, *(extra or []))


def priced_pairs(
    sales: DataFrame, side: RateSide, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every (sale, document) pair on sale day = document day, with the
    converted amount ``amount = price * rate`` (NULL if either is NULL)."""
    rates = broadcast_if_small(side.rates, side.rows, max_broadcast_rows)
    # Sales without a date never pair; filtering the raw column lets the
    # filter reach the scan.
    days = sale_days(sales.where(F.col("transfer_date").isNotNull()))
    pairs = days.join(rates, days["transfer_date"] == rates["date"], "inner")
    return pairs.select(
        "transfer_date",
        *PLACE_KEYS,
        "currency",
        "price",
        "conversion_rate",
        (F.col("price") * F.col("conversion_rate")).alias("amount"),
    )


# Decimal types for exact amounts: prices to 4 places, rates to 10 places.
EXACT_PRICE = "decimal(20,4)"
EXACT_RATE = "decimal(16,10)"


def average_by(pairs: DataFrame, keys: list[str | Column], exact: bool = False) -> DataFrame:
    """Mean converted amount per group; pairs lacking price or rate are skipped.

    With ``exact`` the amounts are decimal products summed without rounding,
    and only the final mean is a double, so every engine that follows the
    same rule gets the same bits; NULL when a group has no priced pair.
    """
    if not exact:
        return pairs.groupBy(*keys).agg(F.avg("amount").alias("price"))
    amount = F.col("price").cast(EXACT_PRICE) * F.col("conversion_rate").cast(EXACT_RATE)
    grouped = pairs.groupBy(*keys).agg(F.sum(amount).alias("_total"), F.count(amount).alias("_n"))
    mean = F.try_divide(F.col("_total").cast("double"), F.col("_n").cast("double"))
    return grouped.select(*keys, mean.alias("price"))


def price_statistics(
    sales: DataFrame,
    rate_docs: DataFrame,
    currencies: list[str] | str = "EUR",
    rate_date: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    exact: bool = False,
) -> DataFrame:
    """Mean converted price per (transfer_date, county, district, city, currency).

    Unsorted; :func:`sort_statistics` gives the published order. ``exact``
    computes the means from decimal sums (see :func:`average_by`).
    """
    wanted = [currencies] if isinstance(currencies, str) else list(currencies)
    side = prepare_rates(rate_docs, wanted, rate_date)
    pairs = priced_pairs(sales, side, max_broadcast_rows)
    return average_by(pairs, ["transfer_date", *PLACE_KEYS, "currency"], exact).select(*OUTPUT_COLUMNS)


def sort_statistics(stats: DataFrame) -> DataFrame:
    """Published order: county, district, city, currency, day; NULLs first."""
    return stats.orderBy(*[F.col(k).asc_nulls_first() for k in SORT_KEYS])


def monthly_statistics(sales: DataFrame, rate_docs: DataFrame, currency: str = "EUR") -> DataFrame:
    """Mean converted price and priced-sale count per (month, county)."""
    side = prepare_rates(rate_docs, [currency], require=False)
    pairs = priced_pairs(sales, side)
    return (
        pairs.groupBy(month_start("transfer_date").alias("month"), "county")
        .agg(F.count("amount").alias("sales"), F.avg("amount").alias("price"))
        .select("month", "county", F.lit(currency).alias("currency"), "sales", "price")
    )


def statistics_rollup(sales: DataFrame, rate_docs: DataFrame, currency: str = "EUR") -> DataFrame:
    """Mean converted price by city, with district, county and overall subtotals.

    One grouping-sets aggregation over the priced pairs: the grouping id
    tells a subtotal's NULL apart from a NULL place.
    """
    side = prepare_rates(rate_docs, [currency], require=False)
    pairs = priced_pairs(sales, side)
    gid = F.col("gid")
    level = (
        F.when(gid == 0, "city")
        .when(gid == 1, "district")
        .when(gid == 3, "county")
        .otherwise("all")
    )
    return (
        pairs.rollup("county", "district", "city")
        .agg(
            F.count("amount").alias("sales"),
            F.avg("amount").alias("price"),
            F.grouping_id("county", "district", "city").alias("gid"),
        )
        .select(level.alias("level"), "county", "district", "city", "sales", "price")
    )


def rate_day_status(rate_docs: DataFrame, currency: str = "EUR") -> DataFrame:
    """Per document day: whether any document gives a usable rate for it."""
    view = conversion_rates(rate_docs, currency)
    return view.groupBy("date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("conversion_rate").alias("usable"),
    )


def rate_coverage_gaps(
    rate_docs: DataFrame, start: str, end: str, currency: str = "EUR"
) -> DataFrame:
    """Days in [start, end) without a document, or whose documents lack the rate."""
    days = day_range(rate_docs.sparkSession, start, end).withColumnRenamed("ds", "day")
    status = rate_day_status(rate_docs, currency)
    joined = days.join(status, days["day"] == status["date"], "left")
    reason = F.when(F.col("date").isNull(), "no_document").when(
        F.col("usable") == 0, "no_rate"
    )
    return joined.select("day", reason.alias("reason")).where(F.col("reason").isNotNull())


def sales_without_rate(sales: DataFrame, rate_docs: DataFrame, currency: str = "EUR") -> DataFrame:
    """Per sale day (NULL included), sales that pricing drops or cannot price."""
    status = rate_day_status(rate_docs, currency)
    per_day = sales.groupBy(epoch_to_date("transfer_date").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("sales")
    )
    joined = per_day.join(status, per_day["sale_day"] == status["date"], "left")
    reason = F.when(F.col("date").isNull(), "no_document").when(
        F.col("usable") == 0, "no_rate"
    )
    return joined.select("sale_day", reason.alias("reason"), "sales").where(
        F.col("reason").isNotNull()
    )


def conflicting_documents(rate_docs: DataFrame, currency: str = "EUR") -> DataFrame:
    """Days held by two or more documents, with the spread of their rates."""
    view = rate_docs.select(
        string_to_date("end_at").alias("end_at"),
        "base",
        rate_at("rates", F.col("end_at"), currency).alias("rate"),
    )
    return (
        view.groupBy("end_at")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.array_join(F.array_sort(F.collect_set("base")), ",").alias("bases"),
        )
        .where(F.col("n_docs") >= 2)
    )


def rate_daily_change(rate_docs: DataFrame) -> DataFrame:
    """Daily rate per currency and its change from the previous rated day."""
    flat = flat_rate_table(rate_docs).where(F.col("rate").isNotNull())
    daily = flat.groupBy(F.upper("currency").alias("currency"), "rate_date").agg(
        F.avg("rate").alias("rate")
    )
    w = Window.partitionBy("currency").orderBy("rate_date")
    return daily.select(
        "currency",
        "rate_date",
        "rate",
        F.lag("rate_date").over(w).alias("prev_date"),
        F.lag("rate").over(w).alias("prev_rate"),
    ).withColumn("change", F.try_divide(F.col("rate"), F.col("prev_rate")) - F.lit(1.0))
