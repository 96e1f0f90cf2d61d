"""Price statistics kept current while sale files arrive.

Sales are read as a stream and joined to the static rate documents; a
stateful aggregation keeps the running sum and count of converted amounts
per (transfer_date, county, district, city, currency). There is no
watermark: a sale months after its day still updates its group. Each
micro-batch appends only the groups it changed to a changelog table; the
current statistics are the latest row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators import pricing
from dayledger.session import use_utc
from dayledger.sources.schemas import SALES
from dayledger.streaming.runner import changelog_batch, read_latest, read_stream, run_available, use_rocksdb_state

KEYS = ["transfer_date", *pricing.PLACE_KEYS, "currency"]


def run_price_statistics_stream(
    spark: SparkSession,
    sales_source: str,
    rate_docs: DataFrame,
    output: str,
    checkpoint: str,
    currency: str = "EUR",
    max_files: int | None = None,
) -> str:
    """Process sale files added since the last run and rewrite the statistics at ``output``."""
    use_utc(spark)
    use_rocksdb_state(spark)
    side = pricing.prepare_rates(rate_docs, [currency])
    sales = read_stream(spark, sales_source, SALES, max_files=max_files)
    pairs = pricing.priced_pairs(sales, side)
    stats = pricing.average_by(pairs, KEYS)
    writer = stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(writer.foreachBatch(changelog_batch(output, KEYS)))
    return output


def read_statistics(spark: SparkSession, output: str) -> DataFrame:
    """The current statistics: the latest row of each group in the changelog."""
    return read_latest(spark, output, KEYS, pricing.OUTPUT_COLUMNS)
