"""Price statistics jobs and rate reports.

The main job reads sales and rate documents from JSON files, checks that the
target currency exists, and overwrites a Parquet folder with the mean
converted price per day and place, sorted by place, currency and day::

    spark-submit -m dayledger.plans.pricing SALES RATES TARGET [CURRENCY [RATE_DATE]]
"""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.dates import SECONDS_PER_DAY
from dayledger.operators import pricing
from dayledger.session import build_session, use_utc, work_path
from dayledger.sources import schemas
from dayledger.sources.files import parquet_partition_overwrite, read_records
from dayledger.sources.tables import load


def run_price_statistics(
    spark: SparkSession,
    sales_path: str,
    rates_path: str,
    target_path: str,
    currency: str | list[str] = "EUR",
    rate_date: str | None = None,
    input_format: str = "json",
) -> str:
    """Read, price, check, sort and overwrite ``target_path`` with Parquet.

    The currency check runs before anything is written, so a missing
    currency leaves earlier output untouched.
    """
    use_utc(spark)
    sales = read_records(spark, sales_path, schemas.SALES, input_format)
    rate_docs = read_records(spark, rates_path, schemas.RATE_DOCS, input_format)
    stats = pricing.price_statistics(sales, rate_docs, currency, rate_date)
    pricing.sort_statistics(stats).write.mode("overwrite").parquet(target_path)
    return target_path


def run_price_statistics_daily(
    spark: SparkSession,
    sales: DataFrame,
    rate_docs: DataFrame,
    target_path: str,
    start: str,
    end: str,
    currency: str = "EUR",
) -> str:
    """Price the sale days in [start, end) into one partition per day.

    Only the days being written are replaced; other day folders stay as
    they are, so a rerun for a sub-range refreshes just that sub-range.
    """
    use_utc(spark)
    # The day range becomes a range on the raw epoch column, so it reaches
    # the scan as a pushed filter instead of being applied after the join.
    lo, hi = (date.fromisoformat(d).toordinal() - EPOCH_ORDINAL for d in (start, end))
    in_range = sales.where(
        (F.col("transfer_date") >= F.lit(lo * SECONDS_PER_DAY))
        & (F.col("transfer_date") < F.lit(hi * SECONDS_PER_DAY))
    )
    stats = pricing.price_statistics(in_range, rate_docs, currency)
    day = F.col("transfer_date").cast("date")
    covers = (day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date"))
    parquet_partition_overwrite(stats, target_path, ["transfer_date"], covers)
    return target_path


def read_daily_partitions(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the day-partitioned statistics back, with ``transfer_date`` as a date."""
    df = spark.read.option("basePath", target_path).parquet(target_path)
    return df.select(
        F.col("transfer_date").cast("date").alias("transfer_date"),
        "county",
        "district",
        "city",
        "currency",
        "price",
    )


EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


# Reports over a folder of tables -------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return load(spark, tables_dir, "price_paid"), load(spark, tables_dir, "rate_docs")


def price_statistics_table(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Price statistics straight from the Parquet tables, in published order."""
    sales, docs = _inputs(spark, tables_dir)
    return pricing.sort_statistics(pricing.price_statistics(sales, docs, currency))


def price_statistics_exact(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Price statistics with means from exact decimal sums, in published order."""
    sales, docs = _inputs(spark, tables_dir)
    return pricing.sort_statistics(pricing.price_statistics(sales, docs, currency, exact=True))


def price_statistics_multi_currency(
    spark: SparkSession, tables_dir: str, currencies: tuple[str, ...] = ("EUR", "USD", "JPY")
) -> DataFrame:
    """Price statistics for several currencies in one pass over the sales,
    written to one Parquet folder and read back."""
    sales, docs = _inputs(spark, tables_dir)
    target = work_path(spark, "price_statistics_multi_currency")
    stats = pricing.price_statistics(sales, docs, list(currencies))
    pricing.sort_statistics(stats).write.mode("overwrite").parquet(target)
    return pricing.sort_statistics(spark.read.parquet(target))


def price_statistics_daily_partitions(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-04-01",
    currency: str = "EUR",
) -> DataFrame:
    """Daily-partitioned price statistics for [start, end), read back."""
    sales, docs = _inputs(spark, tables_dir)
    target = work_path(spark, "price_statistics_daily")
    run_price_statistics_daily(spark, sales, docs, target, start, end, currency)
    return read_daily_partitions(spark, target)


def conversion_rate_view(
    spark: SparkSession, tables_dir: str, currency: str = "EUR", rate_date: str | None = None
) -> DataFrame:
    """One row per rate document: base, document day and its rate in one currency."""
    _, docs = _inputs(spark, tables_dir)
    return pricing.conversion_rates(docs, currency, rate_date)


def flat_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document, rate day and currency, NULL rates kept."""
    _, docs = _inputs(spark, tables_dir)
    return pricing.flat_rate_table(docs)


def monthly_price_statistics(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Mean converted price and priced-sale count per calendar month and county."""
    sales, docs = _inputs(spark, tables_dir)
    return pricing.monthly_statistics(sales, docs, currency)


def price_statistics_rollup(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Mean converted price by city, with district, county and overall subtotals."""
    sales, docs = _inputs(spark, tables_dir)
    return pricing.statistics_rollup(sales, docs, currency)


def rate_coverage_gaps(
    spark: SparkSession,
    tables_dir: str,
    currency: str = "EUR",
    start: str = "2023-01-01",
    end: str = "2025-01-01",
) -> DataFrame:
    """Days of a range with no rate document, or none holding a usable rate."""
    _, docs = _inputs(spark, tables_dir)
    return pricing.rate_coverage_gaps(docs, start, end, currency)


def conflicting_rate_documents(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Days held by several rate documents, with the spread of their rates."""
    _, docs = _inputs(spark, tables_dir)
    return pricing.conflicting_documents(docs, currency)


def sales_without_rate(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Per sale day, the sales that pricing drops or cannot price."""
    sales, docs = _inputs(spark, tables_dir)
    return pricing.sales_without_rate(sales, docs, currency)


def rate_triangulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates between any two currencies of each rate document, through its base."""
    _, docs = _inputs(spark, tables_dir)
    return pricing.cross_rates(docs)


def rate_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean rate per currency and its change from the previous rated day."""
    _, docs = _inputs(spark, tables_dir)
    return pricing.rate_daily_change(docs)


def main(argv: list[str]) -> None:
    """Command-line entry point: SALES RATES TARGET [CURRENCY [RATE_DATE]]."""
    if len(argv) < 3:
        raise SystemExit("usage: SALES RATES TARGET [CURRENCY [RATE_DATE]]")
    sales_path, rates_path, target = argv[:3]
    currency = argv[3] if len(argv) > 3 else "EUR"
    rate_date = argv[4] if len(argv) > 4 else None
    run_price_statistics(build_session("price_statistics"), sales_path, rates_path, target, currency, rate_date)


if __name__ == "__main__":
    main(sys.argv[1:])


# Reference SQL (DuckDB dialect) stating what the reports return, over the
# tables registered as views under their names. Used by the tests.

SALE_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(transfer_date / 86400) AS INTEGER))"


def _rate_sql(day_key: str, currency: str) -> str:
    code = currency.upper()
    return (
        f"coalesce(rates[{day_key}]['{code}'], "
        f"list_filter(map_entries(rates[{day_key}]), lambda e: upper(e.key) = '{code}')[1].value)"
    )


def price_statistics_sql(currency: str = "EUR", rate_date: str | None = None, where: str = "TRUE") -> str:
    """Reference SQL of price statistics for one currency, rate date and day filter."""
    key = f"'{rate_date}'" if rate_date else "end_at"
    return f"""
WITH rates AS (
  SELECT TRY_CAST(end_at AS DATE) AS date, {_rate_sql(key, currency)} AS rate FROM rate_docs
), sales AS (
  SELECT {SALE_DAY_SQL} AS day, county, district, city, price FROM price_paid
)
SELECT s.day AS transfer_date, county, district, city, '{currency}' AS currency, avg(price * rate) AS price
FROM sales s JOIN rates r ON s.day = r.date
WHERE {where}
GROUP BY ALL
"""


PRICE_STATISTICS_SQL = price_statistics_sql("EUR")
PRICE_STATISTICS_FIXED_RATE_DATE_SQL = price_statistics_sql("USD", "2024-03-01")
PRICE_STATISTICS_MULTI_CURRENCY_SQL = " UNION ALL ".join(
    f"({price_statistics_sql(c)})" for c in ("EUR", "USD", "JPY")
)
PRICE_STATISTICS_DAILY_PARTITIONS_SQL = price_statistics_sql(
    "EUR", where="s.day >= DATE '2024-01-01' AND s.day < DATE '2024-04-01'"
)

CONVERSION_RATE_VIEW_SQL = f"""
SELECT doc_id, base AS "from", TRY_CAST(end_at AS DATE) AS date,
       {_rate_sql("end_at", "EUR")} AS conversion_rate, 'EUR' AS "to"
FROM rate_docs
"""

FLAT_RATE_TABLE_SQL = """
WITH days AS (SELECT doc_id, base, end_at, unnest(map_entries(rates)) AS d FROM rate_docs),
entries AS (SELECT doc_id, base, end_at, d.key AS day_key, unnest(map_entries(d.value)) AS e FROM days)
SELECT doc_id, base, TRY_CAST(end_at AS DATE) AS end_at, TRY_CAST(day_key AS DATE) AS rate_date,
       e.key AS currency, e.value AS rate
FROM entries
"""

_PAIRS_SQL = f"""
WITH rates AS (
  SELECT TRY_CAST(end_at AS DATE) AS date, {_rate_sql("end_at", "EUR")} AS rate FROM rate_docs
), pairs AS (
  SELECT {SALE_DAY_SQL} AS day, county, district, city, price * rate AS amount
  FROM price_paid JOIN rates ON {SALE_DAY_SQL} = rates.date
)
"""

MONTHLY_PRICE_STATISTICS_SQL = _PAIRS_SQL + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, county, 'EUR' AS currency,
       count(amount) AS sales, avg(amount) AS price
FROM pairs GROUP BY ALL
"""

PRICE_STATISTICS_ROLLUP_SQL = _PAIRS_SQL + """
SELECT CASE grouping(county, district, city) WHEN 0 THEN 'city' WHEN 1 THEN 'district'
            WHEN 3 THEN 'county' ELSE 'all' END AS level,
       county, district, city, count(amount) AS sales, avg(amount) AS price
FROM pairs GROUP BY ROLLUP (county, district, city)
"""

_DAY_STATUS_SQL = f"""
WITH status AS (
  SELECT TRY_CAST(end_at AS DATE) AS date, count(*) AS documents,
         count({_rate_sql("end_at", "EUR")}) AS usable
  FROM rate_docs GROUP BY 1
)
"""

RATE_COVERAGE_GAPS_SQL = _DAY_STATUS_SQL + """
, days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
)
SELECT day, CASE WHEN status.date IS NULL THEN 'no_document' ELSE 'no_rate' END AS reason
FROM days LEFT JOIN status ON day = status.date
WHERE status.date IS NULL OR status.usable = 0
"""

SALES_WITHOUT_RATE_SQL = _DAY_STATUS_SQL + f"""
, per_day AS (SELECT {SALE_DAY_SQL} AS sale_day, count(*) AS sales FROM price_paid GROUP BY 1)
SELECT sale_day, CASE WHEN status.date IS NULL THEN 'no_document' ELSE 'no_rate' END AS reason, sales
FROM per_day LEFT JOIN status ON sale_day = status.date
WHERE status.date IS NULL OR status.usable = 0
"""

CONFLICTING_RATE_DOCUMENTS_SQL = f"""
SELECT TRY_CAST(end_at AS DATE) AS end_at, count(*) AS n_docs,
       min({_rate_sql("end_at", "EUR")}) AS min_rate, max({_rate_sql("end_at", "EUR")}) AS max_rate,
       array_to_string(list_sort(list_distinct(list(base))), ',') AS bases
FROM rate_docs GROUP BY 1 HAVING count(*) >= 2
"""

RATE_DAILY_CHANGE_SQL = "WITH flat AS (" + FLAT_RATE_TABLE_SQL + """)
, daily AS (SELECT upper(currency) AS currency, rate_date, avg(rate) AS rate FROM flat
            WHERE rate IS NOT NULL GROUP BY 1, 2)
SELECT currency, rate_date, rate, lag(rate_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate,
       CASE WHEN lag(rate) OVER w = 0 THEN NULL ELSE rate / lag(rate) OVER w - 1 END AS change
FROM daily WINDOW w AS (PARTITION BY currency ORDER BY rate_date)
"""

PRICE_STATISTICS_EXACT_SQL = f"""
WITH rates AS (
  SELECT TRY_CAST(end_at AS DATE) AS date, {_rate_sql("end_at", "EUR")} AS rate FROM rate_docs
), sales AS (
  SELECT {SALE_DAY_SQL} AS day, county, district, city, price FROM price_paid
), amounts AS (
  SELECT s.day, county, district, city, CAST(price AS DECIMAL(20,4)) * CAST(rate AS DECIMAL(16,10)) AS amount
  FROM sales s JOIN rates r ON s.day = r.date
)
SELECT day AS transfer_date, county, district, city, 'EUR' AS currency,
       CASE WHEN count(amount) = 0 THEN NULL ELSE CAST(sum(amount) AS DOUBLE) / CAST(count(amount) AS DOUBLE) END AS price
FROM amounts GROUP BY ALL
"""

RATE_TRIANGULATION_SQL = """
WITH entries AS (
  SELECT doc_id, base, end_at, unnest(map_entries(rates[end_at])) AS e FROM rate_docs
), codes AS (
  SELECT doc_id, base, end_at, upper(e.key) AS code, arg_min_null(e.value, e.key) AS rate FROM entries GROUP BY ALL
), usable AS (
  SELECT * FROM codes WHERE rate > 0 AND code IS DISTINCT FROM upper(base)
)
SELECT f.doc_id, f.base, f.code AS "from", TRY_CAST(f.end_at AS DATE) AS date, t.rate / f.rate AS conversion_rate, t.code AS "to"
FROM usable f JOIN usable t ON f.doc_id = t.doc_id AND f.code <> t.code
"""
