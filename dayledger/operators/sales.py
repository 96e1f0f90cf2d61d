"""Analytics over the sales table (16 nullable sale fields).

Places are compared exactly unless stated; NULL places form their own
group. Sale days and months are UTC calendar units of ``transfer_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions.dates import epoch_to_date, month_start
from dayledger.functions.sampling import bernoulli_keep, indicator
from dayledger.operators.scans import next_in_order
from dayledger.sources.schemas import SALE_FIELDS

# Price bands: label, lower bound (inclusive), upper bound (exclusive).
PRICE_BANDS = [
    ("<100k", 0, 100_000),
    ("100k-250k", 100_000, 250_000),
    ("250k-500k", 250_000, 500_000),
    ("500k-1m", 500_000, 1_000_000),
    (">=1m", 1_000_000, None),
]


def normalized_postcode(postcode: Column) -> Column:
    """Upper-cased, with all white space removed."""
    return F.regexp_replace(F.upper(postcode), r"\s+", "")


def price_band(price: Column) -> Column:
    """Price band label of a price; NULL for NULL or negative prices."""
    out = None
    for label, lo, hi in PRICE_BANDS:
        cond = price >= lo if hi is None else (price >= lo) & (price < hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def price_range(price: Column) -> Column:
    """The number of the range a price lies in, rising with the price. Ranges are 1/64
    wide in relation to their prices."""
    steps = F.floor(F.log1p(F.abs(price)) * 64)
    # Prices that are no number come last, as in sorting.
    return F.when(F.isnan(price), F.lit(1 << 40)).otherwise(F.when(price < 0, -steps).otherwise(steps))


def median_price_by_district(sales: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum price per county and district.

    Prices are counted first, then summed per range of prices. Those sums tell which
    range the middle price is in, and only that range's prices are put in order. So a
    district with very many sales is spread over many tasks.
    """
    place = ["county", "district"]
    prices = sales.where(F.col("price").isNotNull()).groupBy(*place, "price").agg(F.count(F.lit(1)).alias("n"))
    prices = prices.withColumn("range", price_range(F.col("price")))
    ranges = prices.groupBy(*place, "range").agg(F.sum("n").alias("n"), F.min("price").alias("low"), F.max("price").alias("high"))
    whole, earlier = Window.partitionBy(*place), Window.unboundedPreceding
    # The middle price, or the two in the middle, by place in the order from 0.
    middles = ranges.select(
        *[F.col(c).alias(f"_{c}") for c in place],
        F.col("range").alias("_range"),
        F.col("n").alias("_n"),
        F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(earlier, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("total"),
        F.min("low").over(whole).alias("min_price"),
        F.max("high").over(whole).alias("max_price"),
    ).withColumns({"first": F.floor((F.col("total") - 1) / 2), "second": F.floor(F.col("total") / 2)})
    middles = middles.where((F.col("before") <= F.col("second")) & (F.col("before") + F.col("_n") > F.col("first")))

    same = F.col("county").eqNullSafe(F.col("_county")) & F.col("district").eqNullSafe(F.col("_district"))
    near = prices.join(middles, same & (F.col("range") == F.col("_range")))
    until = F.col("before") + F.sum("n").over(Window.partitionBy(*place, "range").orderBy("price"))
    near = near.withColumn("until", until)
    at = lambda middle: F.max(F.when((F.col("until") - F.col("n") <= F.col(middle)) & (F.col("until") > F.col(middle)), F.col("price")))
    return near.groupBy(*place).agg(
        F.first("total").alias("n"),
        ((at("first") + at("second")) / 2).alias("median_price"),
        F.first("min_price").alias("min_price"),
        F.first("max_price").alias("max_price"),
    )


def top_districts_by_mean_price(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the highest mean price per county."""
    means = sales.where(F.col("price").isNotNull()).groupBy("county", "district").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price")
    )
    w = Window.partitionBy("county").orderBy(F.col("mean_price").desc(), F.col("district").asc_nulls_last())
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("county", "rank", "district", "n", "mean_price")


def rolling_mean_price_by_district(sales: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day count and mean per district, for every day with sales.

    Daily sums and counts first, so the window runs over at most one row per
    district and day, whatever the sales volume.
    """
    daily = (
        sales.where(F.col("transfer_date").isNotNull() & F.col("price").isNotNull())
        .groupBy("county", "district", epoch_to_date("transfer_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    )
    w = Window.partitionBy("county", "district").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "county",
        "district",
        "day",
        F.sum("n").over(w).alias("n_30d"),
        (F.sum("total").over(w) / F.sum("n").over(w)).alias("mean_30d"),
    )


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def month_over_month_price_change(sales: DataFrame) -> DataFrame:
    """Monthly mean price per county and its change from the previous calendar month."""
    monthly = (
        sales.where(F.col("transfer_date").isNotNull() & F.col("price").isNotNull())
        .groupBy("county", month_start(epoch_to_date("transfer_date")).alias("month"))
        .agg(F.avg("price").alias("mean_price"))
    )
    w = Window.partitionBy("county").orderBy(_month_index(F.col("month"))).rangeBetween(-1, -1)
    prev = F.first("mean_price").over(w)
    return monthly.select("county", "month", "mean_price", prev.alias("prev_mean")).withColumn(
        "change", F.try_divide(F.col("mean_price"), F.col("prev_mean")) - F.lit(1.0)
    )


def property_key(df: DataFrame) -> DataFrame:
    """Add ``_property``: postcode, house number or name, flat and street, normalised."""
    def norm(c: str) -> Column:
        return F.upper(F.trim(F.col(c)))

    return df.withColumn(
        "_property",
        F.struct(
            F.regexp_replace(norm("postcode"), r"\s+", "").alias("postcode"),
            norm("paon").alias("paon"),
            F.coalesce(norm("saon"), F.lit("")).alias("saon"),
            norm("street").alias("street"),
        ),
    )


def repeat_sales(sales: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Consecutive sales of the same property, with price change and gap.

    Columns named in ``carry`` are passed through from the first sale.
    """
    eligible = sales.where(
        (F.col("record_status") == "A")
        & F.col("price").isNotNull()
        & F.col("transfer_date").isNotNull()
        & F.col("postcode").isNotNull()
        & F.col("paon").isNotNull()
        & F.col("street").isNotNull()
    ).dropDuplicates(SALE_FIELDS)
    keyed = property_key(eligible).select(
        "_property", "transaction", "transfer_date", epoch_to_date("transfer_date").alias("day"), "price", *carry
    )
    # Pairs within a property by sale order; a property sold very often is
    # split by sale day rather than ordered in one task.
    nxt = next_in_order(
        keyed,
        ["_property"],
        ["transfer_date", "transaction"],
        F.unix_date("day"),
        ["transaction", "day", "price"],
        prefix="second_",
    ).where(F.col("_has_next"))
    return nxt.select(
        F.col("transaction").alias("first_transaction"),
        "second_transaction",
        F.col("day").alias("first_day"),
        "second_day",
        F.col("price").alias("first_price"),
        "second_price",
        F.datediff("second_day", "day").alias("days_between"),
        *carry,
    )


def duplicate_sales_report(sales: DataFrame) -> DataFrame:
    """Rows identical in all 16 fields that occur more than once, with their count."""
    return (
        sales.groupBy(*SALE_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def postcode_area_stats(sales: DataFrame) -> DataFrame:
    """Sales, mean price and first and last day per postcode outward code."""
    norm = normalized_postcode(F.trim(F.col("postcode")))
    keyed = sales.select(norm.alias("pc"), "price", epoch_to_date("transfer_date").alias("day")).where(
        F.col("pc").isNotNull() & (F.length("pc") >= 5)
    )
    outward = F.expr("substring(pc, 1, length(pc) - 3)")
    return keyed.groupBy(outward.alias("outward")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("price").alias("mean_price"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def price_band_histogram(sales: DataFrame) -> DataFrame:
    """Sales per county and price band."""
    return sales.groupBy("county", price_band(F.col("price")).alias("band")).agg(
        F.count(F.lit(1)).alias("sales")
    )


def county_name_variants(sales: DataFrame) -> DataFrame:
    """County spellings that differ only by case or surrounding white space."""
    per_value = (
        sales.where(F.col("county").isNotNull())
        .groupBy("county")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.upper(F.regexp_replace("county", r"^\s+|\s+$", "")))
    )
    spellings = per_value.groupBy("normalized").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        per_value.join(spellings.where(F.col("_spellings") >= 2), "normalized", "left_semi")
        .select("normalized", "county", "rows")
    )


def sales_volume_by_type(sales: DataFrame) -> DataFrame:
    """Monthly sales and mean price by property type, new-build flag and tenure."""
    month = month_start(epoch_to_date("transfer_date"))
    return sales.groupBy(month.alias("month"), "property_type", "newly_built", "duration").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price")
    )


def new_build_share_by_county(sales: DataFrame) -> DataFrame:
    """Share of new-build sales per county and year."""
    rows = sales.where(F.col("transfer_date").isNotNull() & F.col("newly_built").isNotNull())
    grouped = rows.groupBy("county", F.year(epoch_to_date("transfer_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(indicator(F.col("newly_built"))).cast("long").alias("new_builds")
    )
    return grouped.withColumn("share", F.col("new_builds") / F.col("sales"))


def distinct_postcodes_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct normalised postcodes per county by HyperLogLog++ sketches,
    merged across partitions, with relative standard deviation ``rsd``."""
    pc = normalized_postcode(F.col("postcode"))
    return sales.groupBy("county").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(pc, rsd).alias("postcodes")
    )


def price_quantiles_approx(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per county from mergeable quantile sketches; rank error is
    at most ``n / accuracy``, and each quartile is a price of the county."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = sales.where(F.col("price").isNotNull()).groupBy("county").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("county", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def top_streets(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` streets with the most sales, counted exactly.

    Counts are combined map-side before the shuffle, and the top ``k`` are
    taken with a bounded per-partition heap, so no full sort is run.
    """
    counts = sales.where(F.col("street").isNotNull()).groupBy("street").agg(F.count(F.lit(1)).alias("count_est"))
    top = counts.orderBy(F.col("count_est").desc(), F.col("street").asc()).limit(k)
    w = Window.orderBy(F.col("count_est").desc(), F.col("street").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "street", "count_est")


def sampled_mean_price_by_county(sales: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Mean price per county over a repeatable Bernoulli sample of rows.

    Needs a ``_row_key`` column identifying each row.
    """
    kept = sales.where(F.col("price").isNotNull() & bernoulli_keep(seed, fraction, F.col("_row_key")))
    return kept.groupBy("county").agg(F.count(F.lit(1)).alias("sampled"), F.avg("price").alias("mean_est"))


def sampled_share(
    sales: DataFrame, predicate: Column, fraction: float = 0.25, seed: int = 42, scale: float = 1.0
) -> DataFrame:
    """Estimate ``scale * share`` of rows meeting a predicate from a sample.

    Needs a ``_row_key`` column identifying each row.
    """
    kept = sales.where(bernoulli_keep(seed, fraction, F.col("_row_key")))
    agg = kept.agg(F.count(F.lit(1)).alias("n"), F.sum(indicator(predicate)).cast("long").alias("hits"))
    return agg.select(
        "n",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.try_divide(F.lit(scale) * F.col("hits"), F.col("n")).alias("estimate"),
    )


def repeatable_sample(sales: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """All rows of the transactions kept by a per-transaction draw."""
    keep = F.col("transaction").isNotNull() & bernoulli_keep(seed, fraction, F.col("transaction"))
    return sales.where(keep).select(*SALE_FIELDS)


def predicate_hit_count(sales: DataFrame, predicate: Column) -> DataFrame:
    """Row count and the number of rows meeting a predicate."""
    return sales.agg(
        F.count(F.lit(1)).alias("total"), F.coalesce(F.sum(indicator(predicate)), F.lit(0)).cast("long").alias("hits")
    )
