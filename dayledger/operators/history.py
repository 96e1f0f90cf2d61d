"""Every version of each sale, from dated deliveries of addition, change and delete records.

What is known of a sale after a delivery is one of its records delivered by then: a
deletion before a change before an addition, then the latest delivery, then the
highest record number. The first deletion is final. A version starts with the first
delivery after which any field of the sale is different.

The history table keeps, per sale and delivery, only the delivery's best record.
Adding a delivery appends its reduced records without reading earlier ones, and
reading combines them. So deliveries can be added in any order, whole or in parts,
and adding one again changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from dayledger.functions.dates import epoch_to_date, month_start
from dayledger.session import materialize
from dayledger.sources.committed import commit_folder, committed_folders, write_folder
from dayledger.sources.schemas import SALE_FIELDS, SALES

DELETION = "D"
# Which record counts, whenever it was delivered.
PRIORITY = {"A": 1, "C": 2, DELETION: 3}

HISTORY = StructType(
    [
        *SALES.fields,
        StructField("version", IntegerType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
    ]
)


def reduce_delivery(records: DataFrame) -> DataFrame:
    """The best record of each transaction and delivery. Records without a
    transaction or delivery time, or with another status, are left out."""
    priority = F.coalesce(*[F.when(F.col("record_status") == s, p) for s, p in PRIORITY.items()])
    known = records.where(F.col("transaction").isNotNull() & F.col("delivered_at").isNotNull() & priority.isNotNull())
    best = F.max(F.struct(priority.alias("priority"), "record_id", F.struct(*SALE_FIELDS).alias("sale")))
    return known.groupBy("transaction", "delivered_at").agg(best.alias("best"))


def _combine(reduced: DataFrame) -> DataFrame:
    return reduced.groupBy("transaction", "delivered_at").agg(F.max("best").alias("best"))


def versions(reduced: DataFrame) -> DataFrame:
    """The versions of each sale with the delivery that started each (``valid_from``)
    and the one that started the next (``valid_to``).

    A transaction has one row a delivery here, however many records it had."""
    order = Window.partitionBy("transaction").orderBy("delivered_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The latest delivery wins, but of deletions the first.
    time = F.unix_micros(F.col("delivered_at").cast("timestamp"))
    time = F.when(F.col("best.priority") == PRIORITY[DELETION], -time).otherwise(time)
    record = F.struct(F.col("best.priority"), time.alias("time"), F.col("best.record_id"), F.col("best.sale"))
    known = reduced.select("transaction", "delivered_at", F.max(record).over(so_far)["sale"].alias("sale"))
    before = known.withColumn("before", F.lag("sale").over(order))
    started = before.where(F.col("before").isNull() | ~F.col("sale").eqNullSafe(F.col("before")))
    return started.select(
        "sale.*",
        F.row_number().over(order).alias("version"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(order).alias("valid_to"),
    )


def add_delivery(spark: SparkSession, root: str, records: DataFrame) -> None:
    """Add delivered records to the history at ``root``; an unfinished write is never read."""
    commit_folder(spark, root, write_folder(reduce_delivery(records), root))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions so far (none before the first delivery)."""
    folders = committed_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], HISTORY)
    return versions(_combine(spark.read.parquet(*folders)))


def compact(spark: SparkSession, root: str) -> None:
    """Combine all deliveries so far into one folder, so that reads stay fast.
    Run it now and then, but not while another compaction runs."""
    folders = committed_folders(spark, root)
    if len(folders) > 1:
        commit_folder(spark, root, write_folder(_combine(spark.read.parquet(*folders)), root), replaces=folders)


def sales_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The sales as known at a moment (UTC, without zone)."""
    at = F.lit(moment).cast("timestamp_ntz")
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current & (F.col("record_status") != DELETION)).select(*SALE_FIELDS)


def price_revisions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sales and mean price per month and county after each delivery (``delivered_at``,
    repeats allowed), next to their values after the delivery before.

    Each version adds its price to its month and county when it starts and takes it
    back when the next one does, so a sale that moves leaves its old group. Those
    changes are summed per delivery and then along the deliveries. Sums are decimal,
    because taking a price back from a sum of doubles would leave a rest."""
    price = F.col("price").try_cast("decimal(38,9)")
    counting = history.where(
        (F.col("record_status") != DELETION) & F.col("price").isNotNull() & F.col("transfer_date").isNotNull()
    ).select(month_start(epoch_to_date("transfer_date")).alias("month"), "county", price.alias("price"), "valid_from", "valid_to")
    change = lambda time, sign: F.struct(F.col(time).alias("delivered_at"), F.lit(sign).alias("n"), (F.col("price") * sign).alias("total"))
    changes = counting.select("month", "county", F.explode(F.array(change("valid_from", 1), change("valid_to", -1))).alias("c"))
    changes = (
        changes.select("month", "county", "c.*")
        .where(F.col("delivered_at").isNotNull())
        .groupBy("month", "county", "delivered_at")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )

    # One row a delivery.
    numbered = deliveries.select("delivered_at").where(F.col("delivered_at").isNotNull()).distinct()
    numbered = numbered.select(
        "delivered_at",
        F.row_number().over(Window.orderBy("delivered_at")).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last"),
    )
    order = Window.partitionBy("month", "county").orderBy("number")
    after = changes.join(F.broadcast(numbered), "delivered_at").select(
        "month", "county", "number", "last", F.sum("n").over(order).alias("sales"), F.sum("total").over(order).alias("total")
    )
    # Values hold until the group's next change, so each gives a row for every delivery up to it.
    until = F.coalesce(F.lead("number").over(order) - 1, F.col("last"))
    held = after.select(
        "month", "county", "sales", (F.col("total").cast("double") / F.nullif("sales", F.lit(0))).alias("mean_price"),
        F.sequence("number", until).alias("numbers"), "number",
    )
    was = [F.lag(c).over(order).alias(f"was_{c}") for c in ("sales", "mean_price")]
    rows = held.select("*", *was).where(F.col("sales") > 0).withColumn("at", F.explode("numbers"))
    first = F.col("at") == F.col("number")
    had_sales = F.when(~first | (F.col("was_sales") > 0), True)
    return rows.join(F.broadcast(numbered.select("delivered_at", F.col("number").alias("at"))), "at").select(
        "delivered_at",
        "month",
        "county",
        "sales",
        "mean_price",
        F.when(had_sales, F.when(first, F.col("was_sales")).otherwise(F.col("sales"))).alias("prev_sales"),
        F.when(had_sales, F.when(first, F.col("was_mean_price")).otherwise(F.col("mean_price"))).alias("prev_mean_price"),
    )


def completeness(deliveries: DataFrame, first_month: date) -> DataFrame:
    """How many sales of each month from ``first_month`` on are delivered, how many are
    expected in the end, and the ratio of the two.

    A sale belongs to the month of its earliest addition record, and its delay is the
    number of months until that was delivered. How much a month grows from one delay to
    the next is taken over all months that are old enough to tell, and young months
    grow by the steps they have yet to take (the chain-ladder method). Expected and
    ratio are null where no month tells how a step grows.

    Only the counts per month and delay go through several steps; there are at most as
    many as pairs of months."""
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    first = F.lit(first_month.year * 12 + first_month.month)
    # The last month with a delivery, on every row below.
    last = deliveries.agg(month_number(F.max("delivered_at")).alias("last"))
    additions = deliveries.where((F.col("record_status") == "A") & F.col("transaction").isNotNull())
    earliest = F.min_by("transfer_date", F.struct("delivered_at", "record_id")).alias("transfer_date")
    sales = additions.groupBy("transaction").agg(earliest, F.min("delivered_at").alias("delivered_at"))
    sold = month_number(epoch_to_date("transfer_date"))
    delay = F.greatest(month_number("delivered_at") - sold, F.lit(0))
    cells = sales.select(sold.alias("month"), delay.alias("delay")).groupBy("month", "delay").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.join(F.broadcast(last), F.col("month").between(first, F.col("last")))
    cells = materialize(cells)

    # A month tells of step k (from delay k to k + 1) once delay k + 1 has passed.
    def over_steps(start: Column, name: str) -> DataFrame:
        steps = F.col("last") - F.col("month") - 1
        told = cells.where(start <= steps).select("n", F.explode(F.sequence(start, steps)).alias("step"))
        return told.groupBy("step").agg(F.sum("n").alias(name))

    grown = over_steps(F.greatest(F.col("delay") - 1, F.lit(0)), "after").join(over_steps(F.col("delay"), "before"), "step")
    grown = grown.select(F.col("step").alias("known_step"), (F.col("after") / F.col("before")).alias("growth"))
    months = cells.groupBy("month", "last").agg(F.sum("n").alias("delivered"))
    ahead = F.when(F.col("month") > first, F.sequence(F.col("last") - F.col("month"), F.col("last") - first - 1))
    steps = months.select("*", F.explode_outer(ahead).alias("step")).join(F.broadcast(grown), F.col("step") == F.col("known_step"), "left")
    known = F.count_if(F.col("step").isNotNull() & F.col("growth").isNull()) == 0
    found = steps.groupBy("month", "delivered").agg(known.alias("known"), F.product("growth").alias("growth"))
    expected = F.when(F.col("known"), F.col("delivered") * F.coalesce("growth", F.lit(1.0)))
    return found.select(
        F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)).alias("month"),
        "delivered",
        expected.alias("expected"),
        (F.col("delivered") / expected).alias("completeness"),
    )
