"""Declared schemas of the inputs and outputs.

Declaring them avoids a schema-inference pass over every input and keeps a
job's output types stable whatever the data holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 sale fields, in the order the typed table stores them.
SALE_FIELDS = [
    "transaction",
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "newly_built",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
]

NUMERIC_SALE_FIELDS = ["price", "transfer_date"]
BOOLEAN_SALE_FIELDS = ["newly_built"]
STRING_SALE_FIELDS = [
    f for f in SALE_FIELDS if f not in NUMERIC_SALE_FIELDS + BOOLEAN_SALE_FIELDS
]


def _sales(numeric: T.DataType) -> T.StructType:
    fields = []
    for name in SALE_FIELDS:
        if name in NUMERIC_SALE_FIELDS:
            kind = numeric
        elif name in BOOLEAN_SALE_FIELDS:
            kind = T.BooleanType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(name, kind, True))
    return T.StructType(fields)


# Sales as the statistics jobs read them: price and epoch seconds as doubles.
SALES = _sales(T.DoubleType())

# Sales as the typed warehouse table stores them: every digit of price and
# transfer_date kept.
TYPED_SALES = _sales(T.DecimalType(38, 9))

# Daily currency-rate documents: rates maps an ISO day to currency -> rate.
RATE_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("base", T.StringType(), True),
        T.StructField("start_at", T.StringType(), True),
        T.StructField("end_at", T.StringType(), True),
        T.StructField(
            "rates",
            T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType())),
            True,
        ),
    ]
)

# Raw JSON sale lines as delivered.
SALE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Raw responses of a daily feed, one row per landing.
LANDINGS = T.StructType(
    [
        T.StructField("landing_id", T.LongType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("ds", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

SUBMIT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("master", T.StringType(), True),
        T.StructField("deploy_mode", T.StringType(), True),
        T.StructField("return_code", T.IntegerType(), True),
        T.StructField("submitted_at", T.TimestampNTZType(), True),
    ]
)

SUBMIT_LINES = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

STATUS_POLLS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("poll_no", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("return_code", T.IntegerType(), True),
    ]
)

TASK_LOG = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("dttm", T.TimestampNTZType(), True),
        T.StructField("dag_id", T.StringType(), True),
        T.StructField("task_id", T.StringType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("execution_date", T.TimestampNTZType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("extra", T.StringType(), True),
    ]
)

# Sales as dated update files: each record with its number and delivery time.
SALE_DELIVERIES = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        *SALES.fields,
    ]
)

TABLE_SCHEMAS = {
    "sale_deliveries": SALE_DELIVERIES,
    "price_paid": SALES,
    "price_paid_lines": SALE_LINES,
    "rate_docs": RATE_DOCS,
    "launch_landings": LANDINGS,
    "submit_runs": SUBMIT_RUNS,
    "submit_lines": SUBMIT_LINES,
    "status_polls": STATUS_POLLS,
    "task_log": TASK_LOG,
}
