"""Sales reports over the sales table, and the current-state merge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators import history, merge, sales as ops
from dayledger.operators.price_index import repeat_sales_index
from dayledger.operators.resampling import mean_intervals
from dayledger.session import use_utc, work_path
from dayledger.sources.files import parquet_partition_overwrite
from dayledger.sources.schemas import SALE_FIELDS
from dayledger.sources.tables import load, load_with_row_key
from dayledger.functions.dates import epoch_to_date, month_start


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "price_paid")


def median_price_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, minimum and maximum price per county and district."""
    return ops.median_price_by_district(_sales(spark, tables_dir))


def top_districts_by_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five districts with the highest mean price in each county."""
    return ops.top_districts_by_mean_price(_sales(spark, tables_dir))


def rolling_mean_price_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day trailing sale count and mean price per district and day."""
    return ops.rolling_mean_price_by_district(_sales(spark, tables_dir))


def month_over_month_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price per county and its change from the previous calendar month."""
    return ops.month_over_month_price_change(_sales(spark, tables_dir))


def repeat_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive sales of the same property with their prices and the days between."""
    return ops.repeat_sales(_sales(spark, tables_dir))


def duplicate_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale records delivered more than once, identical in all 16 fields, with their copy count."""
    return ops.duplicate_sales_report(_sales(spark, tables_dir))


def postcode_area_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, mean price and first and last sale day per postcode outward code."""
    return ops.postcode_area_stats(_sales(spark, tables_dir))


def price_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per county and price band."""
    return ops.price_band_histogram(_sales(spark, tables_dir))


def county_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County spellings that differ only by case or surrounding white space."""
    return ops.county_name_variants(_sales(spark, tables_dir))


def sales_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales and mean price by property type, new-build flag and tenure."""
    return ops.sales_volume_by_type(_sales(spark, tables_dir))


def new_build_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new-build sales per county and year."""
    return ops.new_build_share_by_county(_sales(spark, tables_dir))


def distinct_postcodes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct postcodes per county (HyperLogLog++, about 1% error)."""
    return ops.distinct_postcodes_approx(_sales(spark, tables_dir))


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per county from mergeable quantile sketches."""
    return ops.price_quantiles_approx(_sales(spark, tables_dir))


def top_streets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty streets with the most sales, with their counts."""
    return ops.top_streets(_sales(spark, tables_dir))


def _keyed_sales(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return load_with_row_key(spark, tables_dir, "price_paid", list(columns))


def sampled_mean_price_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per county estimated from a repeatable 5% row sample."""
    return ops.sampled_mean_price_by_county(_keyed_sales(spark, tables_dir, "county", "price"), 0.05, 42)


def sampled_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new-build sales estimated from a repeatable 25% row sample."""
    return ops.sampled_share(_keyed_sales(spark, tables_dir, "newly_built"), F.col("newly_built"), 0.25, 42, 1.0)


def repeatable_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of a repeatable 10% sample of transactions."""
    return ops.repeatable_sample(_sales(spark, tables_dir), 0.1, 42)


def predicate_hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and number of new-build rows over the whole table."""
    return ops.predicate_hit_count(_sales(spark, tables_dir), F.col("newly_built"))


def current_sales_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the sales records into a fresh current-state table and read it."""
    root = work_path(spark, "current_sales_state")
    merge.upsert(spark, root, _sales(spark, tables_dir))
    return merge.read_state(spark, root)


def export_sales_by_month(sales: DataFrame, target: str, months: list[str | None] | None = None) -> None:
    """Write sales partitioned by UTC sale month (``month=YYYY-MM-01``; NULL
    months in their own folder). With ``months`` only those months are
    rewritten (None names the NULL month); every other month folder is left byte
    for byte. A rewritten month without any sales left becomes empty."""
    with_month = sales.select(*SALE_FIELDS, month_start(epoch_to_date("transfer_date")).alias("month"))
    wanted = F.lit(True)
    if months is not None:
        dated = [F.lit(m).cast("date") for m in months if m is not None]
        wanted = F.coalesce(F.col("month").cast("date").isin(dated), F.lit(None in months))
    parquet_partition_overwrite(with_month.where(wanted), target, ["month"], covers=wanted)


def read_sales_by_month(spark: SparkSession, target: str) -> DataFrame:
    """Read a month-partitioned sales export back, with ``month`` as a date."""
    df = spark.read.option("basePath", target).parquet(target)
    return df.select(*SALE_FIELDS, F.col("month").cast("date").alias("month"))


def sales_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales written partitioned by sale month and read back."""
    target = work_path(spark, "sales_partitioned_export")
    export_sales_by_month(_sales(spark, tables_dir), target)
    return read_sales_by_month(spark, target)


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly repeat-sales price index per county (first month = 100)."""
    return repeat_sales_index(_sales(spark, tables_dir))


def sales_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the sale deliveries to a fresh history table and read every version of each sale."""
    use_utc(spark)
    root = work_path(spark, "sales_state_history")
    history.add_delivery(spark, root, load(spark, tables_dir, "sale_deliveries"))
    return history.read_history(spark, root)


def price_revisions_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery revised the sales count and mean price of every month and county."""
    use_utc(spark)
    deliveries = load(spark, tables_dir, "sale_deliveries")
    return history.price_revisions(history.versions(history.reduce_delivery(deliveries)), deliveries)


def sales_completeness(spark: SparkSession, tables_dir: str, first_month: date = date(2023, 1, 1)) -> DataFrame:
    """Per sale month, sales delivered so far and the number expected in the end."""
    use_utc(spark)
    return history.completeness(load(spark, tables_dir, "sale_deliveries"), first_month)


def mean_price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per county with the range that 95 % of resampled means lie in."""
    return mean_intervals(_sales(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views.

SALE_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(transfer_date / 86400) AS INTEGER))"
SALE_MONTH_SQL = f"CAST(date_trunc('month', {SALE_DAY_SQL}) AS DATE)"
_SALE_COLUMNS = ", ".join(SALE_FIELDS)

MEDIAN_PRICE_BY_DISTRICT_SQL = """
SELECT county, district, count(*) AS n, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM price_paid WHERE price IS NOT NULL GROUP BY ALL
"""

TOP_DISTRICTS_BY_MEAN_PRICE_SQL = """
WITH means AS (
  SELECT county, district, count(*) AS n, avg(price) AS mean_price
  FROM price_paid WHERE price IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY mean_price DESC, district ASC NULLS LAST) AS rank
  FROM means
)
SELECT county, CAST(rank AS INTEGER) AS rank, district, n, mean_price FROM ranked WHERE rank <= 5
"""

ROLLING_MEAN_PRICE_BY_DISTRICT_SQL = f"""
WITH daily AS (
  SELECT county, district, {SALE_DAY_SQL} AS day, count(*) AS n, sum(price) AS total
  FROM price_paid WHERE transfer_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT county, district, day, sum(n) OVER w AS n_30d, sum(total) OVER w / sum(n) OVER w AS mean_30d
FROM daily
WINDOW w AS (PARTITION BY county, district ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

MONTH_OVER_MONTH_PRICE_CHANGE_SQL = f"""
WITH monthly AS (
  SELECT county, {SALE_MONTH_SQL} AS month, avg(price) AS mean_price
  FROM price_paid WHERE transfer_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT m.county, m.month, m.mean_price, p.mean_price AS prev_mean,
       CASE WHEN p.mean_price = 0 THEN NULL ELSE m.mean_price / p.mean_price - 1 END AS change
FROM monthly m LEFT JOIN monthly p
  ON m.county IS NOT DISTINCT FROM p.county AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

REPEAT_SALES_SQL = f"""
WITH eligible AS (
  SELECT DISTINCT {_SALE_COLUMNS} FROM price_paid
  WHERE record_status = 'A' AND price IS NOT NULL AND transfer_date IS NOT NULL
    AND postcode IS NOT NULL AND paon IS NOT NULL AND street IS NOT NULL
), keyed AS (
  SELECT regexp_replace(upper(trim(postcode)), '\\s+', '', 'g') AS pc, upper(trim(paon)) AS pa,
         coalesce(upper(trim(saon)), '') AS sa, upper(trim(street)) AS st,
         transaction, transfer_date, {SALE_DAY_SQL} AS day, price
  FROM eligible
), paired AS (
  SELECT transaction AS first_transaction, day AS first_day, price AS first_price,
         lead(transaction) OVER w AS second_transaction, lead(day) OVER w AS second_day,
         lead(price) OVER w AS second_price, lead(1) OVER w AS has_next
  FROM keyed WINDOW w AS (PARTITION BY pc, pa, sa, st ORDER BY transfer_date, transaction)
)
SELECT first_transaction, second_transaction, first_day, second_day, first_price, second_price,
       CAST(second_day - first_day AS INTEGER) AS days_between
FROM paired WHERE has_next IS NOT NULL
"""

DUPLICATE_SALES_REPORT_SQL = f"""
SELECT {_SALE_COLUMNS}, count(*) AS copies FROM price_paid GROUP BY ALL HAVING count(*) >= 2
"""

POSTCODE_AREA_STATS_SQL = f"""
WITH keyed AS (
  SELECT regexp_replace(upper(postcode), '\\s+', '', 'g') AS pc, price, {SALE_DAY_SQL} AS day FROM price_paid
)
SELECT left(pc, length(pc) - 3) AS outward, count(*) AS sales, avg(price) AS mean_price,
       min(day) AS first_day, max(day) AS last_day
FROM keyed WHERE pc IS NOT NULL AND length(pc) >= 5 GROUP BY 1
"""

PRICE_BAND_HISTOGRAM_SQL = """
SELECT county,
       CASE WHEN price >= 0 AND price < 100000 THEN '<100k'
            WHEN price >= 100000 AND price < 250000 THEN '100k-250k'
            WHEN price >= 250000 AND price < 500000 THEN '250k-500k'
            WHEN price >= 500000 AND price < 1000000 THEN '500k-1m'
            WHEN price >= 1000000 THEN '>=1m' END AS band,
       count(*) AS sales
FROM price_paid GROUP BY ALL
"""

COUNTY_NAME_VARIANTS_SQL = """
WITH per_value AS (
  SELECT county, count(*) AS rows, upper(regexp_replace(county, '^\\s+|\\s+$', '', 'g')) AS normalized
  FROM price_paid WHERE county IS NOT NULL GROUP BY county
)
SELECT normalized, county, rows FROM per_value
WHERE normalized IN (SELECT normalized FROM per_value GROUP BY 1 HAVING count(*) >= 2)
"""

SALES_VOLUME_BY_TYPE_SQL = f"""
SELECT {SALE_MONTH_SQL} AS month, property_type, newly_built, duration, count(*) AS sales, avg(price) AS mean_price
FROM price_paid GROUP BY ALL
"""

NEW_BUILD_SHARE_BY_COUNTY_SQL = f"""
SELECT county, CAST(year({SALE_DAY_SQL}) AS INTEGER) AS year, count(*) AS sales,
       count(*) FILTER (WHERE newly_built) AS new_builds,
       count(*) FILTER (WHERE newly_built) / count(*) AS share
FROM price_paid WHERE transfer_date IS NOT NULL AND newly_built IS NOT NULL GROUP BY ALL
"""

PREDICATE_HIT_COUNT_SQL = """
SELECT count(*) AS total, CAST(coalesce(sum(CASE WHEN newly_built THEN 1 ELSE 0 END), 0) AS BIGINT) AS hits
FROM price_paid
"""

SALES_PARTITIONED_EXPORT_SQL = f"""
SELECT {_SALE_COLUMNS}, {SALE_MONTH_SQL} AS month FROM price_paid
"""

REPEATABLE_SAMPLE_SQL = f"""
SELECT {_SALE_COLUMNS} FROM price_paid
WHERE transaction IS NOT NULL
  AND CAST('0x' || substr(md5('42:' || transaction), 1, 8) AS BIGINT) / 4294967296.0 < 0.1
"""

SALES_STATE_HISTORY_SQL = f"""
WITH records AS (
  SELECT *, CASE record_status WHEN 'D' THEN 3 WHEN 'C' THEN 2 ELSE 1 END AS priority
  FROM sale_deliveries WHERE record_status IN ('A', 'C', 'D')
), deletions AS (
  SELECT transaction, min(delivered_at) AS deleted_at FROM records WHERE record_status = 'D' GROUP BY 1
), moments AS (
  SELECT DISTINCT r.transaction, r.delivered_at AS moment
  FROM records r LEFT JOIN deletions d USING (transaction) WHERE d.deleted_at IS NULL OR r.delivered_at <= d.deleted_at
), states AS (
  SELECT m.transaction AS id, moment, arg_max(r, (priority, r.delivered_at, record_id)) AS r
  FROM moments m JOIN records r ON m.transaction = r.transaction AND r.delivered_at <= m.moment GROUP BY 1, 2
), compared AS (
  SELECT id, moment, {", ".join(f"r.{c}" for c in SALE_FIELDS)},
         row({", ".join(f"r.{c}" for c in SALE_FIELDS)}) AS now, lag(now) OVER (PARTITION BY id ORDER BY moment) AS before
  FROM states
)
SELECT {_SALE_COLUMNS}, CAST(row_number() OVER w AS INTEGER) AS version, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM compared WHERE before IS NULL OR now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY moment)
"""

PRICE_REVISIONS_BY_DELIVERY_SQL = f"""
WITH history AS ({SALES_STATE_HISTORY_SQL}), deliveries AS (
  SELECT delivered_at, lag(delivered_at) OVER (ORDER BY delivered_at) AS previous
  FROM (SELECT DISTINCT delivered_at FROM sale_deliveries)
), grouped AS (
  SELECT delivered_at, {SALE_MONTH_SQL} AS month, county, count(*) AS sales, avg(price) AS mean_price
  FROM deliveries JOIN history ON valid_from <= delivered_at AND (valid_to IS NULL OR valid_to > delivered_at)
  WHERE record_status <> 'D' AND price IS NOT NULL AND transfer_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT g.delivered_at, g.month, g.county, g.sales, g.mean_price, p.sales AS prev_sales, p.mean_price AS prev_mean_price
FROM grouped g JOIN deliveries d USING (delivered_at)
LEFT JOIN grouped p ON p.delivered_at = d.previous AND p.month = g.month AND p.county IS NOT DISTINCT FROM g.county
"""

SALES_COMPLETENESS_SQL = f"""
WITH bounds AS (
  SELECT 2023 * 12 + 1 AS f, year(max(delivered_at)) * 12 + month(max(delivered_at)) AS l FROM sale_deliveries
), first AS (
  SELECT arg_min(s, (delivered_at, record_id)) AS s FROM sale_deliveries s WHERE record_status = 'A' GROUP BY transaction
), sales AS (
  SELECT year(sold) * 12 + month(sold) AS m, year(d) * 12 + month(d) AS delivery FROM (
    SELECT {SALE_DAY_SQL.replace("transfer_date", "s.transfer_date")} AS sold, s.delivered_at AS d
    FROM first WHERE s.transfer_date IS NOT NULL)
), counted AS (
  SELECT m, greatest(delivery - m, 0) AS k FROM sales, bounds WHERE m BETWEEN f AND l
), growth AS (
  SELECT k.k, count(*) FILTER (WHERE c.k <= k.k + 1) / nullif(count(*) FILTER (WHERE c.k <= k.k), 0) AS g
  FROM bounds, (SELECT unnest(range(0, 1000)) AS k) k LEFT JOIN counted c ON c.m + k.k + 1 <= (SELECT l FROM bounds)
  WHERE k.k < l - f GROUP BY 1
), months AS (SELECT m, count(*) AS delivered FROM counted GROUP BY 1), final AS (
  SELECT m, delivered, delivered * coalesce((
    SELECT CASE WHEN count(*) = count(g) THEN product(g) END FROM growth WHERE k >= l - m AND l - m < l - f HAVING count(*) > 0
  ), CASE WHEN m = f THEN 1.0 END) AS expected
  FROM months, bounds
)
SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1) AS month, delivered, expected, delivered / expected AS completeness FROM final
"""
