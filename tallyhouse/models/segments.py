"""Buyer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
    zeroifnull,
)

from tallyhouse.functions.text import total
from tallyhouse.models.saved import SavedModel
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import parse_order_dates, parse_order_amounts

RFM_COLUMNS = ("recency_days", "order_count", "amount")


@dataclass(frozen=True)
class SegmentModel(SavedModel):
    """Scaling parameters for the log-transformed RFM features, and the scaled cluster centres.

    Segments are numbered from the lowest spend to the highest.
    """

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def features(self) -> list[Column]:
        """Return the standardised feature columns; a zero-variance feature is 0."""
        return [
            (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(RFM_COLUMNS, self.means, self.deviations)
        ]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each buyer's nearest cluster centre."""
        features_df = rfm_df.withColumn("point", array(self.features()))
        distances = array(
            [
                sum(
                    (col("point")[axis] - value) ** 2
                    for axis, value in enumerate(centre)
                )
                for centre in self.centres
            ]
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return features_df.select(
            *rfm_df.columns, nearest_index.cast("int").alias("segment")
        )


def compute_buyer_rfm(orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency (days before the latest order overall), frequency and spend."""
    valid_orders = parse_order_amounts(
        parse_order_dates(orders.filter(col("uid").isNotNull()))
    )
    buyers = materialize(
        valid_orders.groupBy("uid").agg(
            F.max(unix_date("buy_date")).alias("last_day"),
            F.count("*").alias("order_count"),
            total("amount").alias("amount"),
        )
    )
    reference_day = buyers.agg(F.max("last_day")).first()[0] or 0
    recency = (reference_day - col("last_day")).alias("recency_days")
    return buyers.select("uid", recency, "order_count", "amount")


def fit_segments(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> SegmentModel:
    """Fit k-means on all buyers. Too few distinct RFM vectors result in fewer segments."""
    log_features = [_log_transform(name) for name in RFM_COLUMNS]
    count, means, stddevs = rfm_df.agg(
        F.count("*"),
        array([zeroifnull(avg(value)) for value in log_features]),
        array([zeroifnull(stddev_pop(value)) for value in log_features]),
    ).first()
    base_model = SegmentModel(means, stddevs, centres=[[0.0] * len(RFM_COLUMNS)])
    if count == 0:
        return base_model
    features_df = rfm_df.select(
        array_to_vector(array(base_model.features())).alias("features")
    )
    # Spark would choose the block solver, which fails with fewer than k distinct points.
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    centres = kmeans.fit(features_df).clusterCenters()
    sorted_centres = sorted(
        (centre.tolist() for centre in centres), key=lambda centre: centre[::-1]
    )
    return replace(base_model, centres=sorted_centres)


def buyer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster all buyers into up to five segments and save the model for scoring new buyers."""
    rfm_df = compute_buyer_rfm(read_table(spark, data_dir, "t_order"))
    model = fit_segments(rfm_df)
    model.save(spark, model_dir or new_scratch_path(spark, "segments"))
    return model.assign(rfm_df)


def _log_transform(column: str) -> Column:
    return log1p(greatest(col(column).cast("double"), lit(0.0)))
