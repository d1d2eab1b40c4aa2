"""Cluster customers by their behavioural features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import SEED
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import rank_summary
from tillhouse.operators.statistics import z_scores
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import CUSTOMER_IDENTITY

BEHAVIOUR_FEATURES = (
    "total_orders",
    "days_since_last_order",
    "total_sessions",
    "ticket_count",
)

_MAX_FIT_ATTEMPTS = 10


def cluster_by_behaviour(
    features_df: DataFrame, num_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each customer's `BEHAVIOUR_FEATURES` and `cluster_no`, where cluster 1 is the largest.

    The features are long-tailed, so they are log-transformed and standardised. K-means is fitted on
    the distinct points, weighted by customer count.
    """
    customers_df = materialize(
        features_df.select(*CUSTOMER_IDENTITY, *BEHAVIOUR_FEATURES)
    )
    log_features = {
        f"_{name}": F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in BEHAVIOUR_FEATURES
    }
    scaled_df = customers_df.select(
        "*", *z_scores(customers_df, log_features, sample=False)
    )
    scaled_columns = list(log_features)
    points_df = scaled_df.groupBy(*scaled_columns).agg(F.count("*").alias("customers"))
    points_df = materialize(points_df.sortWithinPartitions(*scaled_columns))

    if points_df.count() <= num_clusters:
        ranked_points_df = rank_summary(
            points_df, [F.desc("customers"), *scaled_columns]
        )
        assigned_df = skew_join(scaled_df, ranked_points_df, scaled_columns)
        cluster_no = F.col("rank_no")
    else:
        assembler = VectorAssembler(inputCols=scaled_columns, outputCol="features")
        vectors_df = assembler.transform(points_df)
        model = _fit_kmeans(vectors_df, num_clusters, seed)
        cluster_sizes = dict(
            model.transform(vectors_df).groupBy("prediction").sum("customers").collect()
        )
        clusters_by_size = sorted(
            cluster_sizes, key=lambda cluster: (-cluster_sizes[cluster], cluster)
        )
        assigned_df = model.transform(assembler.transform(scaled_df))
        cluster_no = F.array_position(
            F.lit(clusters_by_size), F.col("prediction")
        ).cast("int")
    return assigned_df.select(*customers_df.columns, cluster_no.alias("cluster_no"))


def _fit_kmeans(vectors_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    kmeans = KMeans(
        k=num_clusters, weightCol="customers", initSteps=5, maxIter=200, tol=1e-3
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(vectors_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )
