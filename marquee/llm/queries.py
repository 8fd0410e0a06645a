"""Queries that apply the corpus operators to a data directory, each returning one row per document or vector."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import detect_contamination
from marquee.llm.documents import text_bytes
from marquee.llm.language_model import LanguageModel
from marquee.llm.line_templates import drop_template_lines
from marquee.llm.minhash import MinHash, near_duplicates
from marquee.llm.mixing import MixConfig, assign_cyclic_weights, compute_repetitions
from marquee.llm.pseudonyms import pseudonymise
from marquee.llm.quality import QualityModel
from marquee.llm.range_join import find_near_duplicate_vectors
from marquee.llm.repeats import remove_repeats
from marquee.llm.resharding import ShardLayout, ShardedCorpus, stored_size
from marquee.llm.toxicity import ToxicityModel
from marquee.operators.staging import spread
from marquee.session import new_workspace
from marquee.sources.datasets import table_path

logger = logging.getLogger(__name__)

NUM_SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
PSEUDONYM_KEY_CONF = "spark.marquee.pseudonyms.secret"
# For demonstration only: anyone can reverse pseudonyms generated with this key.
SAMPLE_KEY = "sample key"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their three-word shingles, and pick one to keep per cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with benchmark items, with a digest of the matching item IDs."""
    report = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    repetitions = compute_repetitions(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return repetitions.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the dropped line numbers."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _id_checksum() % 3 == 1
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on 80% of the labels. Only clearly low-quality text is rejected."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _id_checksum() % 5 == 0
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scores = model.score(docs, accept_at=0.3)
    return scores.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key configured under ``PSEUDONYM_KEY_CONF``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, SAMPLE_KEY)
    if key == SAMPLE_KEY:
        logger.warning(
            "%s is not set, so these pseudonyms use a public key and anyone can reverse them",
            PSEUDONYM_KEY_CONF,
        )
    docs = pseudonymise(spread(read_table(spark, data_dir, "documents")), key)
    return docs.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.9, and pick one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 200-byte substrings, and report the bytes removed and a digest of what remains."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table's files into eight equal shards, and read back each document's shard and slot."""
    corpus = ShardedCorpus.of(read_table(spark, data_dir, "documents"))
    docs = corpus.reshard(
        ShardLayout.even(NUM_SHARDS), new_workspace(spark, "shards")
    ).read()
    slot_col, shard_col = docs.columns[-2:]
    digest_cols = (
        stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    location_cols = F.col(shard_col).alias("shard"), F.col(slot_col).alias("slot")
    return docs.select(
        "doc_id",
        *digest_cols,
        *location_cols,
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under a model trained on 90% of the corpus; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (_id_checksum() % 10).eqNullSafe(0)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))
