"""Queries that run each corpus operator on a full table from an input directory, using production settings.

Texts and token ids are reported as digests so that two runs can be compared cheaply.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import ID_TYPE, round_trip_texts
from tillhouse.llm.corpus import KeepPolicy, read_table, text_or_empty
from tillhouse.llm.exact_dedup import group_exact_duplicates
from tillhouse.llm.line_dedup import drop_shared_lines
from tillhouse.llm.packing import PackingConfig, pack_documents
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.sharding import assign_shards, plan_shards
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from tillhouse.llm.vocabulary import load_vocabulary
from tillhouse.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from tillhouse.session import scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_PACKING = PackingConfig(capacity=4096, end_id=2)
TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SHARDS = 16


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in five or more documents, returning line counts and a digest of each cleaned text."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = drop_shared_lines(
        documents, min_length=40, min_documents=5, keep=KeepPolicy.LARGEST_ID
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read them back and return each record's metadata."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(
        read_table(spark, data_dir, "pages"),
        warc_dir,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    return read_warc(spark, warc_dir).select(
        F.col("headers")[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")[REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded = round_trip_texts(
        read_table(spark, data_dir, "documents"), load_vocabulary(TRAINING_TOKENIZER)
    )
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / ID_TYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id is the one to keep."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), KeepPolicy.LARGEST_ID
    ).drop("text_hash")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards balanced by byte size."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(documents, plan_shards(documents, SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component of near-duplicates."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained with a quarter of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity_score(train_toxicity_model(documents, data_dir))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the `TOKEN_LIMIT` context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and line removal statistics."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = judge_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_failed_lines", "lost_share"
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents` using the labels in `data_dir`, excluding the held-out test set."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack `documents` and return each piece with its token ids and their CRC32 checksum."""
    pieces = pack_documents(
        documents, load_vocabulary(TRAINING_TOKENIZER), TRAINING_PACKING
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
