"""Serve recommendations for a stream of API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.model.content_model import ContentModel
from marquee.plans.serving.recommendations import Recommender
from marquee.plans.serving.requests import validate_requests
from marquee.sources.datasets import stream_input
from marquee.sources.tables import Table
from marquee.streaming.once import append_exactly_once
from marquee.streaming.runner import StreamOptions, RunningStream

RESPONSE_SCHEMA = (
    "request_id bigint, status string, rec_ids array<bigint>, top_similarity double"
)


def start_recommendations(
    spark: SparkSession,
    model_folder: str,
    requests: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> RunningStream:
    """Append one response per request to the table at ``output``, using the latest model available at startup."""
    recommender = Recommender(ContentModel.load(spark, model_folder))

    def build_responses(batch_df: DataFrame) -> DataFrame:
        is_valid = F.col("is_valid")
        # Set top_k to 0 for invalid requests so they can share the same lookup and return no results.
        validated_df = validate_requests(batch_df).withColumn(
            "top_k", F.when(is_valid, F.col("top_k")).otherwise(0)
        )
        return recommender.with_answers(validated_df).select(
            "request_id",
            F.when(~is_valid, "invalid")
            .when(F.size("answer") > 0, "ok")
            .otherwise("not_found")
            .alias("status"),
            F.col("answer.id").alias("rec_ids"),
            F.get("answer", 0)["score"].alias("top_similarity"),
        )

    requests_df = stream_input(spark, requests, "api_requests", pace.max_files)
    rec_requests_df = requests_df.where(F.col("endpoint") == "recommendations")
    return append_exactly_once(
        rec_requests_df,
        "request_id",
        "received_at",
        build_responses,
        Table(spark, output, RESPONSE_SCHEMA),
        pace,
    )
