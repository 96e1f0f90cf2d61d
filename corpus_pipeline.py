"""From raw documents to token ids for training.

Each stage takes a session, the documents that the stage before it kept, and
the folder of tables, and returns the documents it keeps; the last returns token
ids. ``run`` applies all stages and writes each one's result to the shared
folder that ``spark.checkpoint.dir`` names, so that a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm import byte_bpe
from dayledger.llm.decontaminate import find_leaks
from dayledger.llm.line_dedup import remove_shared_lines
from dayledger.llm.near_dedup import near_duplicates
from dayledger.llm.quality_classifier import fit_quality, keep_good
from dayledger.llm.queries import LEAST_QUALITY
from dayledger.operators.broadcast import broadcast_if_small
from dayledger.session import materialize, work_path


# Numbers the rows of a stage. Ids can't: they may be missing, repeated or shared.
ROW = "_corpus_row"


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Each row is judged by its
    own text; null and empty texts are scored too, and an empty table stays empty."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return keep_good(docs, model, LEAST_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sources share. Every row stays, null and empty texts as
    they are; ``n_chars``, where there is such a column, follows the new text."""
    others = [c for c in docs.columns if c not in ("text", "source")]
    packed = docs.select("text", "source", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    kept = remove_shared_lines(packed)
    columns = {c: F.col(c) if c in ("text", "source") else F.col(f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
        columns["n_chars"] = changed.otherwise(columns["n_chars"])
    return kept.select(*[value.alias(name) for name, value in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of copies and near copies (five-word shingles,
    similarity 0.8): that with the smallest id, rows without one last. Texts without
    words, null ones too, have no copies and stay."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, id_col=ROW).select(ROW, "component_id")
    groups = materialize(groups.join(rows.select(ROW, "doc_id"), ROW))
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    return _without(rows, groups.select(ROW).join(kept.select(ROW), ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item, repeated rows each. Null and
    empty texts contain none and stay."""
    rows = _numbered(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col=ROW)
    return _without(rows, leaks.select(ROW).distinct())


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each row's text by byte-level BPE; null and empty texts have none."""
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), byte_bpe.read_ranks())
    return encoded.select("doc_id", "source", "n_tokens", "token_ids")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that it doesn't change."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered rows but those whose numbers are given."""
    dropped = materialize(dropped)
    return rows.join(broadcast_if_small(dropped, dropped.count()), ROW, "left_anti").drop(ROW)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
