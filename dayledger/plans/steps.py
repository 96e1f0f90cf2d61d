"""Single steps of the jobs, each applied to a whole table.

Every function takes ``(spark, tables_dir)`` and returns the step's output
over the named Parquet tables, so each building block of the larger jobs
can be run, inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions import joblogs as L
from dayledger.functions.dates import epoch_to_date as epoch_day
from dayledger.functions.dates import string_to_date as iso_day
from dayledger.functions.sampling import indicator, uniform_draw
from dayledger.operators import feeds as feed_ops
from dayledger.operators import joblogs as log_ops
from dayledger.operators import pricing
from dayledger.session import use_utc
from dayledger.sources.tables import load

FEED_RANGE = ("2024-12-01", "2025-01-01")
URL_TEMPLATE = "https://feeds.example.invalid/v2/launches?from={ds}&to={tomorrow_ds}&feed={feed}"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, name)


def temp_view_sql(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Price statistics written as one Spark SQL statement over temp views
    (named with this package's prefix, so a session's own views are left alone)."""
    _t(spark, tables_dir, "price_paid").createOrReplaceTempView("dayledger_sales")
    pricing.conversion_rates(_t(spark, tables_dir, "rate_docs"), currency).createOrReplaceTempView(
        "dayledger_currencies"
    )
    return spark.sql(
        """
        SELECT date_from_unix_date(CAST(floor(transfer_date / 86400) AS INT)) AS transfer_date,
               county, district, city, `to` AS currency, avg(price * conversion_rate) AS price
        FROM dayledger_sales
        JOIN dayledger_currencies c ON c.date = date_from_unix_date(CAST(floor(transfer_date / 86400) AS INT))
        GROUP BY 1, county, district, city, currency
        ORDER BY county, district, city, currency, transfer_date
        """
    )


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with the sale day derived from epoch seconds and a constant column."""
    sales = _t(spark, tables_dir, "price_paid")
    return sales.withColumns({"transfer_date": epoch_day("transfer_date"), "source": F.lit("price_paid")})


def rename_drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate documents with ``base`` renamed to ``from`` and the nested parts dropped."""
    docs = _t(spark, tables_dir, "rate_docs")
    return docs.withColumn("date", iso_day("end_at")).withColumnsRenamed({"base": "from"}).drop(
        "rates", "start_at", "end_at"
    )


def select_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat rate view projected with aliases, including the keyword column ``to``."""
    view = pricing.conversion_rates(_t(spark, tables_dir, "rate_docs"), "EUR")
    return view.select(F.col("date").alias("rate_day"), F.col("to").alias("currency"), "conversion_rate")


def rate_date_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (sale, rate document) pair on sale day = document day, with the converted amount."""
    side = pricing.prepare_rates(_t(spark, tables_dir, "rate_docs"), ["EUR"])
    return pricing.priced_pairs(_t(spark, tables_dir, "price_paid"), side)


def day_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings of the days in the feed range; the filter is on the raw text column so it reaches the scan."""
    start, end = FEED_RANGE
    landings = _t(spark, tables_dir, "launch_landings")
    return landings.where((F.col("ds") >= start) & (F.col("ds") < end))


def status_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-poll lines that report a driver state."""
    polls = _t(spark, tables_dir, "status_polls")
    return polls.where(L.is_state_line(F.col("line")))


def terminal_state_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed driver states, flagged when tracking stops at them."""
    states = log_ops.driver_state_lines(_t(spark, tables_dir, "status_polls"))
    return states.withColumn("terminal", L.is_terminal(F.col("state")))


def row_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 0/1 new-build indicator for every sale row."""
    sales = _t(spark, tables_dir, "price_paid")
    return sales.select("transaction", indicator(F.col("newly_built")).alias("hit"))


def uniform_draw_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable draw in [-1, 1) per distinct transaction id, seed 42."""
    ids = _t(spark, tables_dir, "price_paid").where(F.col("transaction").isNotNull()).select("transaction").distinct()
    return ids.select("transaction", uniform_draw(42, F.col("transaction"), low=-1.0, high=1.0).alias("draw"))


def epoch_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC sale day of every sale."""
    sales = _t(spark, tables_dir, "price_paid")
    return sales.select("transaction", "transfer_date", epoch_day("transfer_date").alias("sale_day"))


def string_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date of every rate document's end_at text."""
    docs = _t(spark, tables_dir, "rate_docs")
    return docs.select("doc_id", "end_at", iso_day("end_at").alias("end_day"))


def convert_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price times rate for every priced (sale, document) pair."""
    pairs = rate_date_join(spark, tables_dir)
    return pairs.select("transfer_date", "price", "conversion_rate", "amount")


def array_pluck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch names of each valid current document, in order, duplicates kept."""
    current = feed_ops.current_landings(_t(spark, tables_dir, "launch_landings"))
    items = feed_ops.launches_of(F.col("body"))
    return current.select(
        "feed", iso_day("ds").alias("ds"),
        F.transform(items, lambda x: F.variant_get(x, "$.name", "string")).alias("names"),
    ).where(F.col("names").isNotNull())


def array_count_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch count and names joined with ' & ' per valid current document."""
    names = array_pluck(spark, tables_dir)
    return names.select(
        "feed", "ds", F.size("names").alias("n"), F.array_join("names", feed_ops.NAME_SEPARATOR).alias("names")
    )


def daily_count_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed day, launches counted and names joined in order, from one row per launch."""
    items = feed_ops.launch_items(feed_ops.current_landings(_t(spark, tables_dir, "launch_landings")))
    return items.groupBy("feed", "ds").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("listagg(name, ' & ') WITHIN GROUP (ORDER BY pos)").alias("names"),
    )


def digest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-line message of each current landing (location: its URL)."""
    current = feed_ops.current_landings(_t(spark, tables_dir, "launch_landings"))
    judged = feed_ops.judge(current, location=F.col("url"))
    return judged.select("feed", iso_day("ds").alias("ds"), "message", "status")


def daily_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day windows of every feed over the feed range."""
    feeds = _t(spark, tables_dir, "launch_landings").select("feed").distinct()
    return feed_ops.feed_days(feeds, *FEED_RANGE)


def window_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request URLs for the feed range, filled from each window."""
    windows = daily_windows(spark, tables_dir)
    url = feed_ops.fill_template(
        URL_TEMPLATE, ds=F.col("ds"), tomorrow_ds=F.col("tomorrow_ds"), feed=F.col("feed")
    )
    return windows.select("feed", "ds", "tomorrow_ds", url.alias("url"))


def _line_extract(spark: SparkSession, tables_dir: str, name: str, fn) -> DataFrame:
    lines = _t(spark, tables_dir, "submit_lines")
    return lines.select("run_id", "line_no", fn(F.col("line")).alias(name)).where(F.col(name).isNotNull())


def extract_application_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit-output lines naming an application id, with the id."""
    return _line_extract(spark, tables_dir, "application_id", L.application_id)


def extract_driver_pod(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit-output lines naming a driver pod, with the pod."""
    return _line_extract(spark, tables_dir, "driver_pod", L.driver_pod)


def extract_exit_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit-output lines reporting an exit code, with the code."""
    return _line_extract(spark, tables_dir, "exit_code", L.exit_code)


def extract_driver_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit-output lines naming a standalone driver id, with the id."""
    return _line_extract(spark, tables_dir, "driver_id", L.driver_id)


def run_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of each run with the inputs it is decided from."""
    runs = _t(spark, tables_dir, "submit_runs")
    lines = _t(spark, tables_dir, "submit_lines")
    polls = _t(spark, tables_dir, "status_polls")
    out = log_ops.job_run_outcomes(runs, lines, polls, keep=["return_code"])
    return out.select("run_id", "mode", "return_code", "exit_code", "driver_id", "driver_state", "failed_polls", "verdict")


# Reference SQL (DuckDB dialect) over the tables registered as views.

_DAY = "(DATE '1970-01-01' + CAST(floor(transfer_date / 86400) AS INTEGER))"

EPOCH_TO_DATE_SQL = f"SELECT transaction, transfer_date, {_DAY} AS sale_day FROM price_paid"

STRING_TO_DATE_SQL = "SELECT doc_id, end_at, TRY_CAST(end_at AS DATE) AS end_day FROM rate_docs"

ROW_INDICATOR_SQL = "SELECT transaction, CASE WHEN newly_built THEN 1 ELSE 0 END AS hit FROM price_paid"

DAY_WINDOW_FILTER_SQL = """
SELECT landing_id, feed, ds, fetched_at, url, http_status, body FROM launch_landings
WHERE ds >= '2024-12-01' AND ds < '2025-01-01'
"""

STATUS_LINE_FILTER_SQL = """
SELECT run_id, poll_no, line_no, line, return_code FROM status_polls WHERE contains(line, 'driverState')
"""

RENAME_DROP_COLUMNS_SQL = 'SELECT doc_id, base AS "from", TRY_CAST(end_at AS DATE) AS date FROM rate_docs'

DAILY_WINDOWS_SQL = """
SELECT f.feed, CAST(d AS DATE) AS ds, CAST(d + INTERVAL 1 DAY AS DATE) AS tomorrow_ds
FROM (SELECT DISTINCT feed FROM launch_landings) f,
     generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
"""

WINDOW_TEMPLATE_SQL = """
SELECT f.feed, CAST(d AS DATE) AS ds, CAST(d + INTERVAL 1 DAY AS DATE) AS tomorrow_ds,
       'https://feeds.example.invalid/v2/launches?from=' || strftime(d, '%Y-%m-%d') || '&to='
         || strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') || '&feed=' || f.feed AS url
FROM (SELECT DISTINCT feed FROM launch_landings) f,
     generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
"""

EXTRACT_APPLICATION_ID_SQL = """
SELECT run_id, line_no, regexp_extract(line, 'application[0-9_]+') AS application_id FROM submit_lines
WHERE regexp_extract(line, 'application[0-9_]+') <> ''
"""

EXTRACT_DRIVER_POD_SQL = """
SELECT run_id, line_no, regexp_extract(line, 'pod name: (.+?-[a-z0-9]+-driver)', 1) AS driver_pod FROM submit_lines
WHERE regexp_extract(line, 'pod name: (.+?-[a-z0-9]+-driver)', 1) <> ''
"""

EXTRACT_EXIT_CODE_SQL = """
SELECT run_id, line_no, TRY_CAST(regexp_extract(line, 'Exit code: ([0-9]+)', 1) AS INTEGER) AS exit_code
FROM submit_lines WHERE TRY_CAST(regexp_extract(line, 'Exit code: ([0-9]+)', 1) AS INTEGER) IS NOT NULL
"""

EXTRACT_DRIVER_ID_SQL = """
SELECT run_id, line_no, regexp_extract(line, 'driver-[0-9-]+') AS driver_id FROM submit_lines
WHERE regexp_extract(line, 'driver-[0-9-]+') <> ''
"""

UNIFORM_DRAW_SQL = """
SELECT transaction, -1.0 + 2.0 * (CAST('0x' || substr(md5('42:' || transaction), 1, 8) AS BIGINT) / 4294967296.0) AS draw
FROM (SELECT DISTINCT transaction FROM price_paid WHERE transaction IS NOT NULL)
"""
