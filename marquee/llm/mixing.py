"""Resample sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated across sources by weight. A source whose allocation would exceed the maximum number of
epochs is capped, and its excess is redistributed to the other sources until every target is feasible. Each document
then appears once per full epoch of its source. For the remaining fractional epoch, documents are sampled in seeded
hash order until the target is reached, so each source is within half a document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.documents import key_columns, prepare_lookup_table, unique_column_name
from marquee.operators.ordering import with_row_index
from marquee.operators.staging import keep, materialise_with_metrics

# Sampling hashes have 63 bits. The top 12 identify a stratum, so no task sorts more than 1/4096 of a source.
_STRATUM_SHIFT = 51


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters: ``budget`` is a multiple of the corpus word count, and ``max_epochs`` caps each source."""

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError("Expected budget >= 0 and max_epochs > 0.")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code-point order with nulls last."""
    sources, _ = with_row_index(
        docs.select(_source_column()).distinct(),
        [F.col("source").asc_nulls_last()],
        "position",
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source",
        weights[(F.col("position") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def compute_repetitions(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row appears in the mix.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's ``target``, and ``copies``.

    ``weights`` must have ``source`` and ``weight`` columns. Null is a valid source. Sources with no positive weight or
    no words are excluded from the mix. If the capped sources cannot fill the budget, the mix is smaller. Null and
    empty texts have size 0 and are sampled like any other document; long texts are not truncated. Rows with the same
    id and text are all counted and are sampled together, and ids may be null. Other columns are ignored, and empty
    input returns no rows. The result is deterministic for a given seed, regardless of row order or partitioning.
    """
    doc_sizes = keep(_measure_documents(docs, config))
    plan = _build_sampling_plan(doc_sizes, weights, config)
    docs_with_plan = doc_sizes.join(
        plan, F.col("source").eqNullSafe(plan["planned_source"])
    )
    copies = _num_copies(plan, F.col("draw")).alias("copies")
    return docs_with_plan.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, with all columns, repeating each document as specified by ``compute_repetitions``."""
    plan = _build_sampling_plan(keep(_measure_documents(docs, config)), weights, config)
    copy_col = unique_column_name(docs, "copy")
    copies = F.array_repeat(
        F.lit(0), _num_copies(plan, _sampling_hash(config)).cast("int")
    )
    docs_with_plan = docs.alias("docs").join(
        plan, _source_column().eqNullSafe(plan["planned_source"])
    )
    return docs_with_plan.select("docs.*", F.explode(copies).alias(copy_col)).drop(
        copy_col
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _sampling_hash(config: MixConfig) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), *key_columns()), 1)


def _num_copies(plan: DataFrame, sampling_hash: Column) -> Column:
    return plan["epochs"] + F.when(sampling_hash <= plan["last_draw"], 1).otherwise(0)


def _measure_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    return docs.select(
        "doc_id",
        _source_column(),
        word_count.alias("size"),
        _sampling_hash(config).alias("draw"),
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's size, target, full ``epochs`` and ``last_draw``, the hash cutoff for one extra copy."""
    size_rows = doc_sizes.select("source", "size", F.lit(0.0).alias("weight"))
    weight_rows = weights.select(
        _source_column(),
        F.lit(0).alias("size"),
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
    )
    totals = F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    targets = _allocate_targets(
        size_rows.union(weight_rows).groupBy("source").agg(*totals), config
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.select(
        F.col("source").alias("planned_source"),
        "source_size",
        "target",
        epochs.alias("epochs"),
    )
    same_source = F.col("planned_source").eqNullSafe(F.col("source"))
    plan = targets.join(
        _find_sampling_cutoffs(doc_sizes, targets), same_source, "left"
    ).drop("source")
    return prepare_lookup_table(plan, F.octet_length("planned_source"))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by raising the words per unit of weight until no more sources reach their cap."""
    sources, metrics = materialise_with_metrics(sources, words=F.sum("source_size"))
    budget = config.budget * (metrics["words"] or 0)
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = weight * words_per_weight < cap
        num_uncapped, uncapped_weight, capped_words = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(~is_uncapped, cap)),
        ).first()
        if num_uncapped == prev_num_uncapped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _find_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash cutoff for each source's fractional epoch: locate the boundary stratum, then sort only that one."""

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    same_source = F.col("source").eqNullSafe(F.col("planned_source"))
    total_size = F.sum("size").alias("size")
    stratified = doc_sizes.withColumn("stratum", F.shiftright("draw", _STRATUM_SHIFT))
    remainders = targets.selectExpr(
        "planned_source", "target - epochs * source_size AS wanted"
    ).where("wanted > 0")
    strata = (
        stratified.groupBy("source", "stratum")
        .agg(total_size)
        .join(remainders, same_source)
    )
    boundary_strata = strata.withColumn(
        "wanted", F.col("wanted") - sum_preceding_words("stratum")
    ).where("0 <= wanted AND wanted < size")
    boundary_strata = boundary_strata.select(
        "planned_source", F.col("stratum").alias("last_stratum"), "wanted"
    )
    boundary_strata = prepare_lookup_table(
        boundary_strata, F.octet_length("planned_source")
    )
    boundary_docs = stratified.join(
        boundary_strata, same_source & (F.col("stratum") == F.col("last_stratum"))
    )
    sizes_by_hash = boundary_docs.groupBy("source", "stratum", "wanted", "draw").agg(
        total_size
    )
    is_sampled = sum_preceding_words("draw") + F.col("size") / 2 <= F.col("wanted")
    cutoff = F.when(is_sampled, F.col("draw")).otherwise(
        F.shiftleft("stratum", _STRATUM_SHIFT) - 1
    )
    return (
        sizes_by_hash.withColumn("reach", cutoff)
        .groupBy("source")
        .agg(F.max("reach").alias("last_draw"))
    )
