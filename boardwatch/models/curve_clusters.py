"""Cluster daily add curves by shape, such as morning spike, steady climb or evening surge."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day
from boardwatch.operators.leaderboards import PLAYER_DAY_KEYS
from boardwatch.session import materialize

# Maps each curve feature column to the hour at which it is sampled.
SHARES = {f"share_{hour:02d}": hour for hour in (9, 12, 15, 18, 21)}


def build_daily_add_curves(history: DataFrame) -> DataFrame:
    """For each player-day with adds, compute the cumulative share before each hour in ``SHARES``."""
    adds = F.col("adds")
    cumulative_adds = (
        F.max(F.when(F.hour("time_fetched") < hour, adds).otherwise(0)).alias(name)
        for name, hour in SHARES.items()
    )
    return (
        history.filter(F.col("player").isNotNull() & (adds > 0))
        .withColumn("date", calendar_day())
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(F.max(adds).alias("day_adds"), *cumulative_adds)
        .select(
            *PLAYER_DAY_KEYS,
            *((F.col(name) / F.col("day_adds")).alias(name) for name in SHARES),
        )
    )


def cluster_curves(
    curves: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add each curve's k-means ``cluster``, numbered from earliest-rising to latest-rising."""
    curves = materialize(curves)
    # Spark's k-means fails if there are fewer distinct points than clusters.
    num_clusters = curves.select(*SHARES).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return curves.withColumn("cluster", F.lit(0).cast("long"))
    vectors = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        curves
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.005).fit(vectors)
    sort_keys = [
        (-centroid.sum(), i) for i, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ids = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    cluster = cluster_ids[F.col("prediction")].cast("long").alias("cluster")
    return model.transform(vectors).select(*curves.columns, cluster)


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean curve."""
    means = (F.avg(name).alias(name) for name in SHARES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("size"), *means)
