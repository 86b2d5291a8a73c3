"""City clustering and anomaly detection based on temperature, humidity and wind."""

from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.functions.measures import finite_or_null
from roostcast.operators.observations import (
    OBSERVATION_KEY,
    filter_complete_observations,
)
from roostcast.schemas import MAIN_MEASURES
from roostcast.sources.folders import materialize

MEANS = dict(zip(("avg_temp", "avg_humidity", "avg_wind"), MAIN_MEASURES, strict=True))
MIN_DETERMINANT = 1e-6


def cluster_cities(
    observations: DataFrame,
    num_clusters: int = 4,
    min_observations: int = 24,
    seed: int = 1,
) -> DataFrame:
    """Cluster cities by k-means on their standardised mean temperature, humidity and wind."""
    city_means = materialize(
        filter_complete_observations(observations, *MAIN_MEASURES)
        .groupBy("city")
        .agg(
            F.count("*").alias("observations"),
            *(F.avg(measure).alias(mean_col) for mean_col, measure in MEANS.items()),
        )
        .filter(F.col("observations") >= min_observations)
        .drop("observations"),
        "climates",
    )
    scaling_stats = city_means.agg(
        *(F.struct(F.avg(mean_col), F.stddev_pop(mean_col)) for mean_col in MEANS)
    ).first()
    # Skip features whose standard deviation is only floating-point error from averaging equal values.
    scaled_features = [
        (F.col(mean_col) - mean) / stddev
        for mean_col, (mean, stddev) in zip(MEANS, scaling_stats, strict=True)
        if stddev and stddev > abs(mean) * 1e-12
    ]
    if not scaled_features:
        return city_means.withColumn("cluster_no", F.lit(0))
    features_df = city_means.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # An outlier can consume a whole initialisation step, so run one step per cluster.
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        predictionCol="cluster_no",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def score_anomalies(
    observations: DataFrame, min_observations: int = 48, threshold: float = 16
) -> DataFrame:
    """Score each observation by its squared Mahalanobis distance from the city mean and flag anomalies.

    Cities are skipped if a measure is constant or nearly collinear with the other two.
    """
    # In the formulas, t, h and w are the standardised measures, and th, tw and hw their correlations.
    symbols = dict(zip("thw", MAIN_MEASURES, strict=True))
    complete_df = filter_complete_observations(observations, *MAIN_MEASURES)
    moments = complete_df.groupBy("city").agg(
        F.count("*").alias("observations"),
        F.least(*(F.min(measure) < F.max(measure) for measure in MAIN_MEASURES)).alias(
            "all_vary"
        ),
        *(
            F.avg(measure).alias(f"mean_{symbol}")
            for symbol, measure in symbols.items()
        ),
        *(
            F.stddev_pop(measure).alias(f"spread_{symbol}")
            for symbol, measure in symbols.items()
        ),
        *(
            F.try_divide(
                F.covar_pop(col_a, col_b), F.stddev_pop(col_a) * F.stddev_pop(col_b)
            ).alias(a + b)
            for (a, col_a), (b, col_b) in combinations(symbols.items(), 2)
        ),
    )
    baselines = (
        moments.filter(f"observations >= {min_observations} AND all_vary")
        .selectExpr(
            "*", "1 + 2 * th * tw * hw - th * th - tw * tw - hw * hw AS determinant"
        )
        .filter(finite_or_null("determinant") >= MIN_DETERMINANT)
    )
    # Quadratic form of the inverse correlation matrix.
    score_sql = """((1 - hw * hw) * t * t + (1 - tw * tw) * h * h + (1 - th * th) * w * w
                + 2 * ((tw * hw - th) * t * h + (th * hw - tw) * t * w + (th * tw - hw) * h * w)) / determinant"""
    # The rebalance hint gives AQE the size of the baselines, so it can broadcast them or split a skewed partition.
    return (
        complete_df.join(baselines.hint("rebalance"), "city")
        .withColumns(
            {
                a: F.expr(f"({measure} - mean_{a}) / spread_{a}")
                for a, measure in symbols.items()
            }
        )
        .selectExpr(*OBSERVATION_KEY, f"{score_sql} AS score")
        .withColumn("anomalous", F.col("score") > threshold)
    )
