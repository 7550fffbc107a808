"""Regression model for predicting backup duration."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import SECOND, count_time_boundaries, timestamp_literal
from fleetgauge.keys import BACKUP, SERVER
from fleetgauge.operators.backups import DATABASE_NAME_KEY, TYPE_NAMES
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_frame

# The linear spline over log size has a knot at each power of ten from 1 MB to 1 TB: startup time dominates small
# backups and throughput dominates large ones.
SIZE_KNOTS = [10**power for power in range(6, 13)]
RIDGE_PENALTY = 0.001
# Shrinkage strength: a server or database needs about this many backups for its mean residual to get 50% weight.
PRIOR_BACKUPS = 5


def _build_feature_vector() -> Column:
    log_size = F.log("backup_size")
    hinge_terms = [
        F.greatest(log_size - math.log(knot), F.lit(0.0)) for knot in SIZE_KNOTS
    ]
    type_indicators = [
        (F.col("backup_type") == backup_type).cast("double")
        for backup_type in TYPE_NAMES
    ]
    return array_to_vector(
        F.array(log_size, *hinge_terms, F.log("stripes"), *type_indicators)
    )


def backup_duration_model(backups: DataFrame, train_before: datetime) -> DataFrame:
    """Train on backups started before ``train_before`` and predict the duration in seconds of the rest.

    A fleet-wide regression fits ln(1 + seconds) on size, type and stripe count. Its residuals are used to estimate
    server effects, then database effects. Unseen servers and databases add no effect to the fleet-wide prediction.
    """
    valid_backups = backups.where(
        "backup_type IS NOT NULL AND backup_size > 0 AND size(devices) > 0 AND backup_finish_date >= backup_start_date"
    ).select(
        *BACKUP,
        F.lower("database_name").alias("database_name"),
        "backup_type",
        "backup_size",
        F.size("devices").alias("stripes"),
        count_time_boundaries("backup_start_date", "backup_finish_date", SECOND).alias(
            "seconds"
        ),
        (F.col("backup_start_date") < timestamp_literal(train_before)).alias(
            "is_training"
        ),
    )
    dataset = checkpoint_frame(valid_backups.distinct()).withColumns(
        {"features": _build_feature_vector(), "label": F.log1p("seconds")}
    )
    train_df = dataset.where("is_training")
    test_df = dataset.where("NOT is_training")
    if train_df.isEmpty():
        return test_df.select(*BACKUP, "seconds", F.lit(0.0).alias("predicted_seconds"))

    fleet_model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        train_df
    )
    residual_sum = F.col("error")
    backup_count = F.col("seen")
    database_residuals = (
        fleet_model.transform(train_df)
        .groupBy(DATABASE_NAME_KEY)
        .agg(
            F.sum(F.col("label") - F.col("prediction")).alias("error"),
            F.count("*").alias("seen"),
        )
    )
    server_effects = database_residuals.groupBy(SERVER).agg(
        (F.sum(residual_sum) / (F.sum(backup_count) + PRIOR_BACKUPS)).alias(
            "server_effect"
        )
    )
    database_effect = (residual_sum - backup_count * F.col("server_effect")) / (
        backup_count + PRIOR_BACKUPS
    )

    scored = join_aggregate(
        fleet_model.transform(test_df), server_effects, SERVER, "left"
    )
    scored = join_aggregate(scored, database_residuals, DATABASE_NAME_KEY, "left")
    log_estimate = (
        F.col("prediction")
        + null_to_zero("server_effect")
        + null_to_zero(database_effect)
    )
    return scored.select(
        *BACKUP,
        "seconds",
        F.expm1(F.greatest(log_estimate, F.lit(0.0))).alias("predicted_seconds"),
    )
