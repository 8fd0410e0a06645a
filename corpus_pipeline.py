"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All but the last preserve the input schema. The stages accept nulls in any column, empty and very
long texts, duplicate rows, empty tables and extra columns; see each operator's docstring for how these are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.decontamination import drop_contaminated
from marquee.llm.minhash import MinHash, drop_near_duplicates
from marquee.llm.mixing import assign_cyclic_weights, mix_sources
from marquee.llm.queries import MIX_CONFIG, NUM_SHARDS, SOURCE_WEIGHTS, read_table
from marquee.llm.resharding import ShardLayout, ShardedCorpus
from marquee.llm.toxicity import ToxicityModel
from marquee.session import new_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents scoring >= 0.7. Texts with no words are kept."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of 5-word shingles, keeping the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose 13-gram overlap with the benchmark is 5% or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each document zero, one or two times so that the sources match their target weights."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def reshard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write equal-sized shards with minimal data movement and read them back with ``shard`` and ``slot`` columns.

    If the input already has columns with those names, they are kept and the new ones get a trailing underscore.
    """
    return (
        ShardedCorpus.of(docs)
        .reshard(ShardLayout.even(NUM_SHARDS), new_workspace(spark, "shards"))
        .read()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources_by_weight),
    ("sharding", reshard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared workspace for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{workspace}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{workspace}/{name}")
    return docs
