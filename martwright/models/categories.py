"""Listing category classification and weekly demand forecasting by category."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from martwright.functions.dates import epoch_millis, local_date
from martwright.models.training import save_and_reload, training_cutoff
from martwright.plans.lines import current_lines, join_lines_to_orders, with_listing
from martwright.plans.orders import booked_orders
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import resolve_output_dir

# Match words of two or more letters. Model numbers and pack sizes don't predict the category.
TITLE_WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
NUM_TITLE_FEATURES = 2**15

FORECAST_WEEKS = 8
LEVEL_WEEKS = 8
TREND_WEEKS = 52
# The fraction of the past year's trend that is expected to continue.
TREND_DAMPING = 0.5


def listing_category_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the category of each recent or uncategorised listing from its title.

    Naive Bayes on hashed words trains in one pass over the older listings and needs no vocabulary.
    """
    cutoff = training_cutoff(as_of)
    listings = (
        Extract(spark, source_dir).table("listings").filter(col("title").isNotNull())
    )
    is_training = col("category").isNotNull() & (
        col("created_at") < epoch_millis(cutoff)
    )
    examples = listings.filter(is_training).select("title", "category")
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    if not label_indexer.labels:
        raise ValueError(
            f"no listing from before {cutoff} has both a title and a category"
        )
    stages = [
        # Uppercasing also case-folds sharp s (U+00DF). trim() stops Spark optimising away lower().
        SQLTransformer(
            statement="SELECT *, upper(trim(lower(title))) AS folded FROM __THIS__"
        ),
        RegexTokenizer(
            inputCol="folded", outputCol="words", pattern=TITLE_WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_TITLE_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.2),
        IndexToString(inputCol="prediction", outputCol="predicted_category").setLabels(
            label_indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(examples))
    model = save_and_reload(
        model, resolve_output_dir(spark, output_dir), "listing_category"
    )
    return model.transform(listings.filter(~is_training)).select(
        "listing_id", "category", "predicted_category"
    )


def _aggregate_weekly_demand(extract: Extract, start: date) -> DataFrame:
    """Build a map from week to order count for each category. Week 0 begins on `start`."""
    week = floor(datediff(local_date("ordered_at"), lit(start)) / 7).cast("int")
    orders = booked_orders(extract).select("order_id", week.alias("week"))
    order_categories = (
        with_listing(current_lines(extract), extract)
        .select("order_id", "category")
        .filter(col("category").isNotNull())
        .distinct()
    )
    return (
        join_lines_to_orders(
            orders.filter(col("week") < FORECAST_WEEKS), order_categories
        )
        .groupBy("category", "week")
        .count()
        .groupBy("category")
        .agg(
            F.min("week").alias("first_week"),
            map_from_entries(collect_list(struct("week", "count"))).alias("demand"),
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return each category's forecast and actual orders for the last eight weeks.

    The forecast uses only earlier weeks, extrapolating their recent average with a damped one-year
    trend. Weeks with no orders are zero-filled from the category's first order onwards.
    """
    start = as_of - timedelta(weeks=FORECAST_WEEKS, days=as_of.weekday())
    week = col("week")
    order_count = zeroifnull(try_element_at("demand", week))
    is_recent = week.between(-LEVEL_WEEKS, -1)
    is_training = week < 0
    actual = struct(week, order_count.alias("actual_orders"))
    week_range = sequence(
        greatest("first_week", lit(-TREND_WEEKS)), lit(FORECAST_WEEKS - 1)
    )
    fitted = (
        _aggregate_weekly_demand(Extract(spark, source_dir), start)
        .filter(col("first_week") < 0)
        .withColumn("week", explode(week_range))
        .groupBy("category")
        .agg(
            avg(when(is_recent, order_count)).alias("level"),
            avg(when(is_recent, week)).alias("level_week"),
            zeroifnull(regr_slope(order_count, when(is_training, week))).alias("trend"),
            collect_list(when(~is_training, actual)).alias("ahead"),
        )
    )
    predicted = col("level") + TREND_DAMPING * col("trend") * (week - col("level_week"))
    forecast = fitted.select("*", inline("ahead")).select(
        "category",
        date_add(lit(start), 7 * week).alias("week_start"),
        "actual_orders",
        greatest(predicted, lit(0.0)).alias("forecast_orders"),
    )
    return Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/demand_forecast"
    ).replace(forecast)
