"""Measure concept drift for a rating model that is not retrained."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.clock import make_timestamp_literal
from marquee.functions.numbers import coalesce_to_zero
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import materialise_with_metrics
from marquee.plans.feedback.biases import fit_biases
from marquee.plans.feedback.ratings import MAX_RATING, MIN_RATING, current


def compute_daily_errors(
    feedback_df: DataFrame, catalogue_df: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a bias model on the ratings before the cutoff and return its error metrics for each day from then on.

    Feedback is evaluated even if it is later replaced or withdrawn. Users and movies unseen in training get zero bias.
    """
    is_holdout = F.col("rated_at") >= make_timestamp_literal(cutoff)
    training_df, metrics = materialise_with_metrics(
        current(feedback_df.where(~is_holdout), catalogue_df), mean=F.avg("rating")
    )
    model_df = fit_biases(training_df)
    global_mean = F.lit(metrics["mean"]).cast("double")

    def with_predictions(df: DataFrame) -> DataFrame:
        for entity in ("user", "movie"):
            biases_df = model_df.where(F.col("entity") == entity).select(
                "entity_id", F.col("expected_rating") - global_mean
            )
            df = skew_safe_join(
                df,
                biases_df.toDF(f"{entity}_id", f"{entity}_bias"),
                [f"{entity}_id"],
                "left",
            )
        return df.withColumn(
            "prediction",
            global_mean
            + coalesce_to_zero("user_bias")
            + coalesce_to_zero("movie_bias"),
        )

    holdout_df = feedback_df.where(
        is_holdout
        & F.col("rating").between(MIN_RATING, MAX_RATING)
        & global_mean.isNotNull()
    ).distinct()
    holdout_df = skew_safe_join(
        holdout_df,
        catalogue_df.select(F.col("id").alias("movie_id")),
        ["movie_id"],
        "left_semi",
    )
    rmse = F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))
    return (
        with_predictions(holdout_df)
        .groupBy(F.to_date("rated_at").alias("day"))
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if(
                F.col("user_bias").isNull() | F.col("movie_bias").isNull()
            ).alias("unknown_count"),
            F.avg("rating").alias("mean_rating"),
            F.avg("prediction").alias("mean_prediction"),
            rmse.alias("rmse"),
        )
        .withColumn("training_rmse", with_predictions(training_df).agg(rmse).scalar())
    )
