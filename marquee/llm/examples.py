"""Draw a bounded sample of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.documents import select_keyed_text, prepare_lookup_table


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ids by hash and return ``version``, ``bytes`` and ``label`` for their documents.

    The label is 1 if ``label_col`` is positive in any ``labels`` row with that id, else 0. Null ids and values in
    ``labels`` are ignored.
    """
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col(label_col).cast("double") > 0).cast("int").alias("label"),
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        select_keyed_text(docs)
        .join(prepare_lookup_table(sampled_labels), "doc_id")
        .select("version", "bytes", "label")
    )
