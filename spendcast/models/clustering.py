"""Behavioural segmentation with k-means, initialised from equal-sized buckets of total spend.

This initialisation makes the result deterministic and never worse than the spend buckets alone. MLlib's estimator
only supports random initial centroids, which depend on how the rows are partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import signed_log
from spendcast.operators.folds import block_number
from spendcast.operators.ranking import with_position
from spendcast.schema import FEATURES
from spendcast.sources.scratch import materialize

_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in FEATURES)
# Squared distances below this are floating-point noise.
_DISTANCE_EPSILON = 1e-20

Centroids = dict[int, list[float]]


def _round_mean(mean: float) -> float:
    """Round off the last digits of a mean, which depend on summation order."""
    return round(mean, 12)


def _standardise_features(customers_df: DataFrame) -> list[Column]:
    log_cols = [signed_log(name) for name in FEATURES]
    stats = customers_df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    ).first()
    return [
        (
            (x - _round_mean(mean)) / float(f"{stddev:.12g}")
            if has_variance
            else F.lit(0.0)
        ).alias(col_name)
        for col_name, x, (mean, stddev, has_variance) in zip(
            _SCALED_COLUMNS, log_cols, stats
        )
    ]


def _squared_distances(centroids: Centroids, k: int) -> Column:
    """Return an array column of squared distances to each centroid, with infinity for empty clusters."""

    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({col_name} - {value!r}D, 2)"
            for col_name, value in zip(_SCALED_COLUMNS, centroid)
        )

    exprs = [
        build_distance_sql(centroids[i]) if i in centroids else "double('inf')"
        for i in range(k)
    ]
    return F.expr(f"array({', '.join(exprs)})")


def _with_nearest_cluster(
    df: DataFrame, output_col: str, centroids: Centroids, k: int
) -> DataFrame:
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return df.withColumn("distances", _squared_distances(centroids, k)).withColumn(
        output_col, nearest.cast("int")
    )


def _update_centroids(df: DataFrame, cluster_col: str) -> tuple[Centroids, float]:
    """Return the centroids by ``cluster_col`` and the fraction of points reassigned from their current ``cluster``."""
    stats_df = df.groupBy(cluster_col).agg(
        F.array(*map(F.avg, _SCALED_COLUMNS)).alias("centre"),
        F.count("*").alias("size"),
        F.count_if(F.col(cluster_col) != F.col("cluster")).alias("moved"),
    )
    rows = stats_df.collect()
    centroids = {
        row[cluster_col]: [_round_mean(mean) for mean in row.centre] for row in rows
    }
    return centroids, sum(row.moved for row in rows) / max(
        sum(row.size for row in rows), 1
    )


def cluster_customers(
    features_df: DataFrame,
    k: int = 5,
    min_stable_fraction: float = 0.99,
    max_passes: int = 200,
) -> DataFrame:
    """Return each customer's ``cluster`` and ``distance`` to its centroid, using standardised signed-log features.

    Converges once at least ``min_stable_fraction`` of the customers are nearest to their own cluster's centroid.
    """
    customers_df = materialize(features_df.select("customer_id", *FEATURES))
    points_df = materialize(
        with_position(customers_df, ["amount_sum", "customer_id"]).select(
            "customer_id",
            *_standardise_features(customers_df),
            block_number(k).alias("cluster"),
        )
    )
    assigned_df = points_df
    centroids, _ = _update_centroids(assigned_df, "cluster")
    for _ in range(max_passes):
        seeds = dict(centroids)
        empty_clusters = [cluster for cluster in range(k) if cluster not in centroids]
        if empty_clusters:
            # Reseed one empty cluster at the point farthest from its nearest centroid.
            dist_df = points_df.withColumn(
                "gap", F.array_min(_squared_distances(centroids, k))
            )
            farthest = (
                dist_df.where(F.col("gap") > _DISTANCE_EPSILON)
                .orderBy(F.desc("gap"), "customer_id")
                .first()
            )
            if farthest:
                seeds[empty_clusters[0]] = [
                    farthest[col_name] for col_name in _SCALED_COLUMNS
                ]
        new_centroids, change_rate = _update_centroids(
            _with_nearest_cluster(assigned_df, "nearest", seeds, k), "nearest"
        )
        if change_rate <= 1 - min_stable_fraction and seeds == centroids:
            break
        assigned_df, centroids = (
            _with_nearest_cluster(points_df, "cluster", seeds, k),
            new_centroids,
        )
    else:
        raise RuntimeError(f"The clusters did not settle in {max_passes} passes.")
    distance = F.sqrt(_squared_distances(centroids, k)[F.col("cluster")])
    return assigned_df.select("customer_id", "cluster", distance.alias("distance"))
