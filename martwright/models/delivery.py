"""Return risk and shipment transit time models."""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exp, log, lower, trim, upper

from martwright.functions.dates import moment
from martwright.functions.documents import json_field
from martwright.functions.money import paise_to_rupees
from martwright.functions.rules import first_match
from martwright.models.training import (
    fit_logistic_regression,
    safe_log1p,
    predicted_probability,
    save_and_reload,
    training_cutoff,
    with_prior_rows,
)
from martwright.operators.dedupe import top_row
from martwright.plans.orders import current_orders, with_parties
from martwright.plans.shipments import shipment_journeys
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.staging import materialize, resolve_output_dir
from martwright.states import OrderState

# The transit time assumed when there is no shipment history.
PRIOR_TRANSIT_HOURS = 72


def _distance(origin_prefix: str, destination_prefix: str) -> Column:
    """Classify the distance between two locations from their `<prefix>_city` and `<prefix>_state`."""
    same_state, same_city = (
        lower(trim(f"{origin_prefix}_{field}"))
        == lower(trim(f"{destination_prefix}_{field}"))
        for field in ("state", "city")
    )
    return first_match(
        [
            (same_state & same_city, "city"),
            (same_state, "state"),
            (~same_state, "country"),
        ],
        default="unknown",
    )


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict return risk for recent delivered or returned orders, alongside the actual outcome.

    The model is trained on earlier orders and uses only features known when an order is placed.
    """
    extract = Extract(spark, source_dir)
    status = col("order_status")
    completed_orders = current_orders(extract).filter(
        status.isin(OrderState.RETURNED, OrderState.DELIVERED)
    )
    features = {
        "payment_mode": upper(json_field("extra_data", "selected_payment_method")),
        "channel": json_field("extra_data", "channel"),
        "distance": _distance("seller", "buyer"),
        "value": F.round(safe_log1p(paise_to_rupees("total_order_sp_paise")), 1),
    }
    orders = materialize(
        with_parties(completed_orders, extract)
        .withColumns(features | {"returned": status == OrderState.RETURNED})
        .select("order_id", "ordered_at", "returned", *features)
    )
    is_training = col("ordered_at") < moment(training_cutoff(as_of))
    examples = orders.filter(is_training).withColumn(
        "label", col("returned").cast("double")
    )
    model = fit_logistic_regression(examples, list(features))
    model = save_and_reload(model, resolve_output_dir(spark, output_dir), "return_risk")
    return model.transform(orders.filter(~is_training)).select(
        "order_id", "returned", predicted_probability().alias("risk")
    )


def transit_time_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict transit hours at pickup for recently delivered shipments, alongside the actual hours.

    Delays are multiplicative, so the model is fitted on log transit time. It therefore predicts the
    median and is robust to a few very slow shipments.
    """
    extract = Extract(spark, source_dir)
    original_bookings = top_row(
        extract.table("shipment_groups"), "shipment_group_id", "updated_at"
    )
    distance = _distance("from", "to")
    features = {
        "service": col("shipment_type"),
        "distance": distance,
        "service_by_distance": concat_ws("/", "shipment_type", distance),
        "origin": col("from_state"),
        "destination": col("to_state"),
    }
    shipments = materialize(
        shipment_journeys(extract)
        .filter(col("transit_hours") > 0)
        .join(original_bookings, "shipment_group_id", "left")
        .withColumns(features)
        .select("shipment_group_id", "started_at", "transit_hours", *features)
    )
    is_training = col("started_at") < moment(training_cutoff(as_of))
    examples = shipments.filter(is_training).withColumn("label", log("transit_hours"))
    stages = [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=512),
        LinearRegression(solver="normal", regParam=0.002),
    ]
    model = Pipeline(stages=stages).fit(
        with_prior_rows(examples, [math.log(PRIOR_TRANSIT_HOURS)])
    )
    model = save_and_reload(
        model, resolve_output_dir(spark, output_dir), "transit_time"
    )
    return model.transform(shipments.filter(~is_training)).select(
        "shipment_group_id",
        col("transit_hours").alias("actual_hours"),
        exp("prediction").alias("predicted_hours"),
    )
