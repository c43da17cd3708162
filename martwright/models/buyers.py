"""Buyer churn prediction and RFM segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from martwright.functions.dates import hours_between, moment
from martwright.functions.money import paise_to_rupees, total
from martwright.models.training import (
    fit_logistic_regression,
    safe_log1p,
    predicted_probability,
    save_and_reload,
)
from martwright.plans.orders import booked_orders
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import (
    materialize,
    materialize_with_metric,
    resolve_output_dir,
    staged,
)

# A buyer has churned if it places no orders for this long.
CHURN_HORIZON = timedelta(days=90)
ACTIVITY_WINDOWS_DAYS = (30, 90, 365)

SEGMENT_COUNT = 5
SEGMENT_SEED = 1


def _build_churn_snapshots(
    orders: DataFrame, snapshot_dates: list[date]
) -> tuple[DataFrame, list[str]]:
    """Build point-in-time features and a churn label for each existing buyer on each snapshot date."""
    age = col("age_days")
    is_past = age > 0
    past_age = when(is_past, age)
    features = {
        "recency": F.min(past_age),
        "tenure": F.max(past_age),
        "orders": count(past_age),
        "usual_gaps_missed": F.min(past_age) * count(past_age) / F.max(past_age),
        **{f"orders_{n}d": count_if(past_age <= n) for n in ACTIVITY_WINDOWS_DAYS},
    }
    snapshots = (
        orders.withColumn("day", explode(array(*map(moment, snapshot_dates))))
        .withColumn("age_days", hours_between("ordered_at", "day") / 24)
        .filter(age > -CHURN_HORIZON.days)
        .groupBy("buyer_id", "day")
        .agg(
            bool_or(is_past).alias("known"),
            bool_and(is_past).alias("churned"),
            *(F.round(log1p(value), 1).alias(name) for name, value in features.items()),
        )
        .filter("known")
    )
    return materialize(snapshots), list(features)


def buyer_churn_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each buyer's predicted 90-day churn risk and actual outcome.

    Buyers are scored at the latest month start whose outcome is known by `as_of`. The model is
    trained on a snapshot from 90 days before that cutoff, so post-cutoff orders can't leak into it.
    """
    cutoff = (as_of - CHURN_HORIZON).replace(day=1)
    orders = booked_orders(Extract(spark, source_dir))
    snapshots, features = _build_churn_snapshots(
        orders, [cutoff - CHURN_HORIZON, cutoff]
    )
    is_holdout = col("day") == moment(cutoff)
    examples = snapshots.filter(~is_holdout).withColumn(
        "label", col("churned").cast("double")
    )
    model = fit_logistic_regression(examples, features)
    model = save_and_reload(model, resolve_output_dir(spark, output_dir), "buyer_churn")
    return model.transform(snapshots.filter(is_holdout)).select(
        "buyer_id", "churned", predicted_probability().alias("churn_risk")
    )


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(col("point")))


def _fit_kmeans(points: DataFrame) -> KMeansModel:
    """Fit k-means on count-weighted grid cells, keeping the training set small for any input size."""
    cell = transform("point", lambda coordinate: F.round(coordinate, 1)).alias("point")
    # The default solver fails if there are fewer cells than segments.
    k_means = KMeans(weightCol="count", predictionCol="segment", solver="row")
    k_means.setParams(k=SEGMENT_COUNT, maxIter=100, tol=0.005, seed=SEGMENT_SEED)
    with staged(points.groupBy(cell).count()) as cells:
        return k_means.fit(_with_features(cells))


def _describe_centroids(
    spark: SparkSession,
    model: KMeansModel,
    scaling_params: dict[str, tuple[float, float]],
) -> DataFrame:
    """Return each centroid and its values in original units, inverting each feature's scaling."""
    points = lit([centroid.tolist() for centroid in model.clusterCenters()])
    centroids = spark.range(1, numPartitions=1).select(
        posexplode(points).alias("segment", "point")
    )
    return centroids.withColumns(
        {
            name: expm1(col("point")[i] * scale + mean)
            for i, (name, (mean, scale)) in enumerate(scaling_params.items())
        }
    )


def buyer_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster buyers on log-transformed, standardised recency, frequency and spend.

    Also writes the `segment_centres` table, which describes each segment's centroid.
    """
    buyers, buyer_count = materialize_with_metric(
        booked_orders(Extract(spark, source_dir))
        .groupBy("buyer_id")
        .agg(
            datediff(lit(as_of), F.max("ordered_at")).alias("recency_days"),
            count("*").alias("order_count"),
            total("total_order_sp_paise").alias("amount_paise"),
        ),
        count("*"),
    )
    if not buyer_count:
        return buyers.withColumn("segment", lit(0))
    features = {
        "recency_days": safe_log1p(col("recency_days")),
        "order_count": safe_log1p(col("order_count")),
        "amount": safe_log1p(paise_to_rupees("amount_paise")),
    }
    feature_stats = buyers.agg(
        *(array(avg(x), stddev_pop(x)) for x in features.values())
    ).first()
    scaling_params = [(mean, stddev or 1.0) for mean, stddev in feature_stats]
    scaled_features = [
        (x - mean) / scale
        for x, (mean, scale) in zip(features.values(), scaling_params)
    ]
    points = buyers.withColumn("point", array(*scaled_features))
    model = _fit_kmeans(points)
    centroids_table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/segment_centres"
    )
    centroids_table.replace(
        _describe_centroids(spark, model, dict(zip(features, scaling_params)))
    )
    return model.transform(_with_features(points)).drop("point", "features")
