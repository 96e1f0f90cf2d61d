"""Daily feed landings: picking the current landing, judging documents,
digesting days, exploding launches, and listing the days still to fetch.

A feed lands one response per (feed, ds). A day landed twice keeps both
landings; the current one is the latest ``fetched_at`` (ties to the higher
``landing_id``). A document is valid when it is one JSON object whose
``launches`` is an array of objects that each carry a non-null string
``name``; anything else is marked invalid instead of failing the run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions import json as J
from dayledger.functions.dates import month_start, string_to_date
from dayledger.operators.scans import next_in_order

# The digest's one-line messages: a day with launches, and a day without.
LAUNCH_MESSAGE = "%d rocket launch(es) on %s (%s)."
EMPTY_MESSAGE_PREFIX = "No rockets found in "
NAME_SEPARATOR = " & "


def day_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day in [start, end) as column ``ds``; empty when end <= start."""
    n = max((date.fromisoformat(end) - date.fromisoformat(start)).days, 0)
    first = F.lit(start).cast("date")
    return spark.range(0, n, 1, max(1, min(n // 4096 + 1, 64))).select(
        F.date_add(first, F.col("id").cast("int")).alias("ds")
    )


def daily_windows(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One-day windows [ds, tomorrow_ds) covering [start, end)."""
    return day_range(spark, start, end).select("ds", F.date_add("ds", 1).alias("tomorrow_ds"))


def feed_days(feeds: DataFrame, start: str, end: str) -> DataFrame:
    """Every (feed, ds) for the feeds given and the days in [start, end).

    Each feed row generates its own days, so no cross join is planned.
    """
    n = max((date.fromisoformat(end) - date.fromisoformat(start)).days, 0)
    if n == 0:
        empty = F.lit(None).cast("date")
        return feeds.select("feed", empty.alias("ds"), empty.alias("tomorrow_ds")).limit(0)
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    return feeds.select("feed", F.explode(days).alias("ds")).select(
        "feed", "ds", F.date_add("ds", 1).alias("tomorrow_ds")
    )


def current_landings(landings: DataFrame) -> DataFrame:
    """The current landing of each (feed, ds), with ``n_landings``.

    One aggregation with partial (map-side) combining: no window sort, and a
    day landed many times never gathers more than one candidate per task.
    """
    payload = F.struct(*[F.col(c) for c in landings.columns])
    order = F.struct("fetched_at", "landing_id")
    picked = landings.groupBy("feed", "ds").agg(
        F.max_by(payload, order).alias("current"), F.count(F.lit(1)).alias("n_landings")
    )
    return picked.select(
        *[F.col(f"current.{c}").alias(c) for c in landings.columns], "n_landings"
    )


def latest_landings(landings: DataFrame) -> DataFrame:
    """Like :func:`current_landings` without urls and bodies, which are then not shuffled."""
    return current_landings(landings.select("landing_id", "feed", "ds", "fetched_at", "http_status"))


def launches_in(doc: Column) -> Column:
    """The ``launches`` elements of a parsed document as array<variant>, or
    NULL unless the document is an object whose ``launches`` array holds
    only elements with a string ``name``.

    ``$.name`` of an element that is not an object is absent, so checking
    that every element has a string name also checks they are objects.
    """
    items = F.try_variant_get(J.field(doc, "launches"), "$", "array<variant>")
    each_named = F.forall(items, lambda x: F.coalesce(J.kind(J.field(x, "name")) == "string", F.lit(False)))
    return F.when(items.isNotNull() & each_named, items)


def launches_of(body: Column) -> Column:
    """The ``launches`` elements of a valid document text, else NULL."""
    return launches_in(J.single_object(J.strip_space(body)))


def judge(docs: DataFrame, body: str = "body", ds: str = "ds", location: Column | None = None) -> DataFrame:
    """Add status, n, names and message for each document row.

    ``location`` is what the message of an empty day names (the landed
    file's path, or the request URL for a landing not stored as a file).
    The launches are parsed into their own column first, so each document
    is parsed once however many outputs read them.
    """
    parsed = docs.select("*", launches_of(F.col(body)).alias("_items"))
    items = F.col("_items")
    names = F.transform(items, lambda x: F.variant_get(x, "$.name", "string"))
    n = F.size(items)
    joined = F.array_join(names, NAME_SEPARATOR)
    where = location if location is not None else F.lit("")
    message = F.when(
        n > 0, F.format_string(LAUNCH_MESSAGE, n, F.col(ds).cast("string"), joined)
    ).otherwise(F.concat(F.lit(EMPTY_MESSAGE_PREFIX), where))
    valid = items.isNotNull()
    return parsed.select(
        *[F.col(c) for c in docs.columns],
        F.when(valid, n).cast("int").alias("n"),
        F.when(valid, joined).alias("names"),
        F.when(valid, message).alias("message"),
        F.when(valid, "ok").otherwise("invalid").alias("status"),
    )


def digest(docs: DataFrame) -> DataFrame:
    """Daily digest of documents ``(feed, ds, location, body)``."""
    judged = judge(docs, location=F.col("location"))
    return judged.select(
        "feed", string_to_date("ds").alias("ds"), "n", "names", "message", "status"
    )


def launch_items(current: DataFrame) -> DataFrame:
    """One row per launch of each valid current document, in array order."""
    items = current.select("feed", string_to_date("ds").alias("ds"), launches_of(F.col("body")).alias("items"))
    exploded = items.select("feed", "ds", F.posexplode("items").alias("pos0", "item"))
    raw_id = J.field(F.col("item"), "id")
    integral = F.to_json(raw_id).rlike("^-?[0-9]+$")
    launch_id = F.when(integral, F.try_variant_get(raw_id, "$", "bigint"))
    return exploded.select(
        "feed",
        "ds",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        launch_id.alias("launch_id"),
        F.variant_get("item", "$.name", "string").alias("name"),
    )


def launch_changes(landings: DataFrame) -> DataFrame:
    """Launch names whose number differs between a landing of a feed day and the valid
    landing of that day before it (by ``fetched_at``, then ``landing_id``).

    Landings of one day are paired per day of fetching and not in one sorted group,
    and the names of each pair are counted before they are shuffled."""
    names = F.transform(launches_of(F.col("body")), lambda x: F.variant_get(x, "$.name", "string"))
    valid = landings.select("landing_id", "feed", "ds", "fetched_at", names.alias("names")).where(F.col("names").isNotNull())
    # From the latest landing back, so that the next one in this order is the one before.
    back = valid.select(
        "landing_id", "feed", "ds", "names",
        (-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("time"), (-F.col("landing_id")).alias("number"),
        (-F.unix_date(F.col("fetched_at").cast("date"))).alias("day"),
    )
    pairs = next_in_order(back, ["feed", "ds"], ["time", "number"], F.col("day"), ["landing_id", "names"], "prev_")
    count = lambda column, before, after: F.transform(
        column, lambda name: F.struct(name.alias("name"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    )
    each = F.explode(F.concat(count("prev_names", 1, 0), count("names", 0, 1)))
    keys = ["landing_id", "prev_landing_id", "feed", string_to_date("ds").alias("ds")]
    counts = pairs.where("_has_next").select(*keys, each.alias("n")).select("landing_id", "prev_landing_id", "feed", "ds", "n.*")
    counts = counts.groupBy("landing_id", "prev_landing_id", "feed", "ds", "name").agg(
        F.sum("before").alias("n_before"), F.sum("after").alias("n_after")
    )
    return counts.where(F.col("n_before") != F.col("n_after"))


def name_frequency(items: DataFrame) -> DataFrame:
    """Items per launch name and the number of feed days it occurs on."""
    return items.groupBy("name").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count_distinct("feed", "ds").alias("days"),
    )


def name_first_seen(items: DataFrame) -> DataFrame:
    """First and last day and number of feeds per launch name."""
    return items.groupBy("name").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count_distinct("feed").alias("feeds"),
    )


def status_by_month(digested: DataFrame) -> DataFrame:
    """Digested days per feed, month and kind (ok, empty, invalid)."""
    kind = (
        F.when((F.col("status") == "ok") & (F.col("n") > 0), "ok")
        .when(F.col("status") == "ok", "empty")
        .otherwise("invalid")
    )
    return digested.groupBy("feed", month_start("ds").alias("month"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("days")
    )


def body_kind(stripped: Column, value: Column) -> Column:
    """What a landed body holds: empty, html, launches, other_json,
    unparseable; from its stripped text and its parsed JSON value."""
    is_object = F.substring(stripped, 1, 1) == "{"
    return (
        F.when(stripped == "", "empty")
        .when(stripped.startswith("<"), "html")
        .when(is_object & launches_in(value).isNotNull(), "launches")
        .when(value.isNotNull(), "other_json")
        .otherwise("unparseable")
    )


def landing_status_audit(landings: DataFrame) -> DataFrame:
    """Landings per feed, HTTP status and kind of body (each body parsed once)."""
    stripped = landings.select("feed", "http_status", J.strip_space(F.col("body")).alias("_text"))
    parsed = stripped.select("feed", "http_status", "_text", J.single_json(F.col("_text")).alias("_value"))
    kinds = parsed.select("feed", "http_status", body_kind(F.col("_text"), F.col("_value")).alias("kind"))
    return kinds.groupBy("feed", "http_status", "kind").agg(F.count(F.lit(1)).alias("landings"))


def missing_days(feed_windows: DataFrame, landed: DataFrame) -> DataFrame:
    """(feed, ds) windows with nothing landed: the work list of a backfill."""
    return feed_windows.join(landed.select("feed", "ds"), ["feed", "ds"], "left_anti")


def fill_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders of a URL or path template from columns."""
    out = F.lit(template)
    for name, value in values.items():
        out = F.replace(out, F.lit("{" + name + "}"), value.cast("string"))
    return out


def landing_latency(landings: DataFrame) -> DataFrame:
    """Per feed and month: days with a successful landing, and the mean and
    largest hours from the end of the requested day to its first status-200
    landing."""
    ok = landings.where(F.col("http_status") == 200).select(
        "feed", string_to_date("ds").alias("ds"), "fetched_at"
    )
    first = ok.groupBy("feed", "ds").agg(F.min("fetched_at").alias("first_ok"))
    day_end = F.date_add("ds", 1).cast("timestamp_ntz")
    hours = (F.unix_micros(F.col("first_ok").cast("timestamp")) - F.unix_micros(day_end.cast("timestamp"))) / F.lit(3.6e9)
    return first.groupBy("feed", month_start("ds").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours")
    )
