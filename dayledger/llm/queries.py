"""Corpus jobs over a folder of tables.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``benchmark``, runs one operator over the whole table with its
production settings, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm import byte_bpe, pair_checked_bpe, token_files
from dayledger.llm.conversation_repair import apply_edits, digest_conversations, find_edits, turn_gaps
from dayledger.llm.decontaminate import find_leaks
from dayledger.llm.importance_resampling import bucket_gains, draw_by_weight, feature_counts, weigh
from dayledger.llm.licences import find_licences, fit_licences
from dayledger.llm.line_dedup import remove_shared_lines
from dayledger.llm.near_dedup import near_duplicates
from dayledger.llm.quality_classifier import fit_quality, held_out, score_quality
from dayledger.llm.quality_rules import judge_documents
from dayledger.llm.sharding import stratified_shards
from dayledger.llm.substring_dedup import remove_repeated_passages
from dayledger.session import materialize, work_path

#: Texts that score less are rejected.
LEAST_QUALITY = 0.3
SHARDS = 8


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten sources or more share."""
    found = remove_shared_lines(_documents(spark, tables_dir))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates(_documents(spark, tables_dir), shingle_words=2, percent=80)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, log-likelihood ratio and verdict of every document."""
    return judge_documents(_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on the labelled rows
    that aren't held out."""
    docs = _documents(spark, tables_dir)
    scores = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a benchmark item in them, and which."""
    return find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards with the corpus's mixture of sources and equal row counts."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    shards = stratified_shards(docs, SHARDS, id_cols=("doc_id", "text_crc32"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document has."""
    return remove_repeated_passages(_documents(spark, tables_dir), window=50, with_text=False)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and list
    where each document starts, its length and its checksum."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(_documents(spark, tables_dir), path, token_files.read_tokenizer())
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(_documents(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def checked_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by guessed and checked tokens, decode the ids, and give
    digests of both."""
    tokenizer = pair_checked_bpe.read_vocabulary()
    encoded = pair_checked_bpe.encode(_documents(spark, tables_dir).select("doc_id", "text"), tokenizer).drop("text")
    decoded = pair_checked_bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the benchmark texts, and the
    tenth of the documents of 20 words or more that is drawn by it."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    gains = bucket_gains(feature_counts(docs), feature_counts(spark.read.parquet(f"{tables_dir}/benchmark.parquet")))
    drawn = draw_by_weight(weigh(docs, gains).drop("text"), percent=10, least_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of all ``conversations`` (ids, repeats allowed), and
    a checksum of the repaired messages. Those without ``turns`` have no faults."""
    edits = materialize(find_edits(turns))
    digests = digest_conversations(apply_edits(turns, edits))
    found = conversations.select("conv_id").distinct()
    for part in (turn_gaps(turns), edits, digests):
        part = part.withColumnRenamed("conv_id", "_id")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with family and probability."""
    docs = _documents(spark, tables_dir)
    return find_licences(docs, fit_licences(docs))
