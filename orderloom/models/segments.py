"""Customer segmentation by purchase behaviour, for marketing campaigns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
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
)

from orderloom.functions.times import days_between
from orderloom.insights.customers import buyer_totals
from orderloom.models.holdout import checkpoint_with_latest_time
from orderloom.schema import DOUBLE, PERSON_ID

_MEASURES = ("recency_days", "orders", "revenue")


def customer_segments(
    fact_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) with k-means; segment 0 spends least.

    Features are log-transformed and standardised, so that neither outliers such as resellers nor the
    currency unit dominate the clustering.
    """
    totals, latest_time = checkpoint_with_latest_time(
        buyer_totals(fact_df), "last_purchase"
    )
    customers = totals.withColumn(
        "recency_days", days_between("last_purchase", latest_time)
    ).select(PERSON_ID, *_MEASURES)
    log_features = [
        log1p(greatest(col(name).cast(DOUBLE), lit(0.0))) for name in _MEASURES
    ]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]

    training_df = customers.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=5e-3, solver="row").fit(
        training_df
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    return customers.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
