"""Adding columns that Python code makes of one other column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Convert = Callable[[pa.Array], Iterator[tuple[pa.Array, ...]]]


def add_columns(rows: DataFrame, source: str, start: Callable[[], Convert], added: str) -> DataFrame:
    """Add the columns that ``added`` declares, replacing any of those names.

    ``start`` is called once in each task and returns a function that converts an
    array of the source column's values, a few rows at a time. The other columns
    pass through as one struct."""
    fields = StructType.fromDDL(added).fields
    names = [field.name for field in fields]
    others = [F.col(f"`{c}`") for c in rows.columns if c not in names]
    if source in names:
        raise ValueError(f"the column {source} would be replaced by the result")
    packed = rows.select(F.struct(*others).alias("row"), F.col(f"`{source}`").alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            done = 0
            for columns in convert(batch.column(1)):
                row = batch.column(0).slice(done, len(columns[0]))
                done += len(row)
                yield pa.RecordBatch.from_arrays([row, *columns], names=["row", *names])

    out = packed.mapInArrow(run, StructType([packed.schema["row"], *fields]))
    return out.select("row.*", *names)
