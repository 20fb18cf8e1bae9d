"""Cluster phishing lures with k-means over their TF-IDF vectors."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    greatest,
    lit,
    size,
    unwrap_udt,
    zip_with,
)

from lurewatch.operators.baseline import fit_vocabulary
from lurewatch.operators.detectors import with_offline_score
from lurewatch.operators.frames import coalesce_small_partitions, repartition_if_small
from lurewatch.operators.splits import SEED
from lurewatch.sources.scratch import materialize

N_CLUSTERS = 8
MAX_ITERATIONS = 1000

# K-means converges when no centroid moves further than this; the vectors have unit length.
CONVERGENCE_TOLERANCE = 1e-3

_RESULT_SCHEMA = "text_id bigint, cluster_id int, distance double, offline_score int"


def cluster_lures(train: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Assign a cluster and centroid distance to each phishing text containing a vocabulary term.

    Clusters are numbered in order of their lowest `text_id`. `distance` is the squared Euclidean
    distance to the centroid, and `offline_score` shows which clusters the rules miss.
    """
    vocabulary = fit_vocabulary(train)
    if not vocabulary.terms:
        return train.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    vectors = vocabulary.vectorize(
        with_offline_score(repartition_if_small(train.filter("label = 1")))
    )
    materialized = materialize(
        vectors.select("text_id", "offline_score", "features"), "lures"
    )
    lures = materialized.filter(size(unwrap_udt("features")["values"]) > 0)
    n_lures = lures.count()
    if not n_lures:
        return train.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    kmeans = KMeans(
        k=n_clusters, seed=SEED, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(coalesce_small_partitions(lures, n_lures))
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The families have not settled in {MAX_ITERATIONS} iterations"
        )
    clustered = model.transform(lures)
    return clustered.join(
        broadcast(_compute_centroids(clustered)), "prediction"
    ).select(
        "text_id",
        col("cluster_id").cast("int"),
        _squared_distance().alias("distance"),
        "offline_score",
    )


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return one row per cluster with its ID and the exact mean of its feature vectors."""
    clusters = clustered.groupBy("prediction").agg(
        F.min("text_id").alias("first_id"),
        Summarizer.mean(col("features")).alias("centre"),
    )
    rows = [
        {
            "prediction": cluster.prediction,
            "cluster_id": idx,
            "centre": cluster.centre.toArray(),
            "centre_square": cluster.centre.norm(2) ** 2,
        }
        for idx, cluster in enumerate(
            sorted(clusters.collect(), key=lambda row: row.first_id)
        )
    ]
    return clustered.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


def _squared_distance() -> Column:
    """Compute |x - c|^2 as |c|^2 plus the sum of x * (x - 2c) over the non-zero entries of x."""
    vector = unwrap_udt("features")
    contributions = zip_with(
        vector["indices"], vector["values"], lambda i, x: x * (x - 2 * get("centre", i))
    )
    distance = aggregate(contributions, col("centre_square"), lambda acc, x: acc + x)
    return greatest(distance, lit(0.0))
