"""Segment addresses by behaviour, using k-means on log-transformed profile counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.tokens.activity import PROFILE_COUNT_COLUMNS
from chainloom.workspace import stage

_POINTS_PER_PARTITION = 50_000
_SEED = 1
_MAX_STEPS = 1000


def segment_addresses(
    profiles: DataFrame, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each `address` with its `segment`, numbered from least to most active.

    Most addresses share a few low-activity profiles, so the model is fitted on distinct profiles
    weighted by frequency. Segment centroids and sizes are saved in `model_dir`.
    """
    feature_vector = array_to_vector(F.array(*map(F.log1p, PROFILE_COUNT_COLUMNS)))
    addresses = stage(profiles.select("address", *PROFILE_COUNT_COLUMNS)).rows
    distinct_profiles = stage(addresses.groupBy(*PROFILE_COUNT_COLUMNS).count())
    points = distinct_profiles.rows.withColumn("features", feature_vector)
    with_segment = _fit_segment_model(
        points, distinct_profiles.count, min(num_segments, distinct_profiles.count)
    )

    segment_size = F.sum("count")
    centroid_cols = [
        (F.sum(F.log1p(name) * F.col("count")) / segment_size).alias(f"log_{name}")
        for name in PROFILE_COUNT_COLUMNS
    ]
    summary = (
        with_segment(points)
        .groupBy("segment")
        .agg(segment_size.alias("addresses"), *centroid_cols)
    )
    summary.write.parquet(f"{model_dir}/segments")
    return with_segment(addresses.withColumn("features", feature_vector)).select(
        "address", "segment"
    )


def _fit_segment_model(
    points: DataFrame, num_points: int, num_segments: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means and return a function that adds `segment` to a DataFrame with `features`."""
    if num_segments < 2:
        return lambda df: df.withColumn("segment", F.lit(0))
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    partitioned = points.repartition(
        2 + num_points // _POINTS_PER_PARTITION, *PROFILE_COUNT_COLUMNS
    )
    kmeans = KMeans(k=num_segments, weightCol="count", seed=_SEED, maxIter=_MAX_STEPS)
    model = kmeans.fit(partitioned.sortWithinPartitions(*PROFILE_COUNT_COLUMNS))
    if model.summary.numIter >= _MAX_STEPS:
        raise RuntimeError(f"The segments were still moving after {_MAX_STEPS} steps.")
    sort_keys = [(centroid.sum(), *centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    return lambda df: model.transform(df).withColumn(
        "segment", segment_ids[F.col("prediction")]
    )
