"""Audience segments learned by k-means over each user's activity profile."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.profiles import user_counts
from socialpulse.session import checkpoint_dir
from socialpulse.sources.tables import SocialTables

FEATURES = (
    "posts",
    "likes_given",
    "comments_given",
    "likes_received",
    "comments_received",
    "followers",
    "followings",
)


def user_activity_clusters(t: SocialTables, k: int = 5, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """Assign every user to one of ``k`` segments of similar activity.

    Counts are heavy-tailed (celebrity accounts, a viral photo), so each is taken as
    ``log(1 + n)`` and standardised before k-means|| (distributed initialisation and
    Lloyd iterations, one pass over the users per iteration).  The features are
    checkpointed once, so the joins behind them run a single time.  Raises an error if the
    centres still move after ``max_iter`` iterations.  Returns
    ``user_id, cluster`` and the features used.
    """
    profile = user_counts(t, list(FEATURES))
    logged = profile.select("user_id", *[F.log1p(F.col(c)).alias(f"log_{c}") for c in FEATURES])
    # Scaling, k-means and the assignment each read the features: compute the joins of
    # five tables once and keep the result in the shared checkpoint folder.
    checkpoint_dir(logged.sparkSession)
    logged = logged.checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(logged)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not converged within max_iter={max_iter} iterations")
    assigned = model.transform(logged)
    return assigned.select("user_id", F.col("cluster").cast("long").alias("cluster"), *[f"log_{c}" for c in FEATURES])
