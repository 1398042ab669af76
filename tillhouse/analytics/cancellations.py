"""Order cancellation risk. Reports include cancelled orders in revenue; this estimates how much is at risk."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.model.statuses import is_cancelled
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import highest_key

# Prior weight, in orders, for smoothing a customer's cancellation rate toward the overall rate.
_RATE_PRIOR_ORDERS = 10


def predict_cancellation_risk(
    sales_df: DataFrame, held_out_days: int = 180
) -> DataFrame:
    """Predict the ``risk`` of each order in the last ``held_out_days`` days, training on all earlier orders.

    Fits a logistic regression on order value, line count, weekday and the customer's cancellation rate before
    the order date. To avoid leakage, held-out order statuses are excluded from both training and those rates.
    """
    cutoff_date_key = highest_key(sales_df, "date_key") - held_out_days
    orders_df = materialize(
        sales_df.groupBy("order_id").agg(
            F.expr("min(date_key) AS day"),
            F.expr(f"min(date_key) <= {cutoff_date_key} AS known"),
            F.expr("min(customer_key) AS customer_key"),
            F.expr("sum(line_total) AS order_total"),
            F.expr("count(*) AS lines"),
            F.bool_or(is_cancelled()).alias("cancelled"),
        )
    )
    output_cols = ["order_id", "order_total", "cancelled"]
    train_count, cancelled_count = (
        orders_df.filter("known").selectExpr("count(*)", "count_if(cancelled)").first()
    )
    overall_rate = (cancelled_count + 0.5) / (train_count + 1)
    if cancelled_count in (0, train_count):
        return orders_df.filter("NOT known").select(
            *output_cols, F.lit(overall_rate).alias("risk")
        )

    features_df = materialize(_with_features(orders_df, overall_rate))
    train_df = features_df.filter("known").select(
        array_to_vector("features").alias("features"),
        F.expr("double(cancelled) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(train_df)
    # Round the coefficients so that nondeterministic summation order does not affect the predictions.
    terms = (
        f"{weight:.4f}D * features[{i}]" for i, weight in enumerate(model.coefficients)
    )
    log_odds = " + ".join([f"{model.intercept:.4f}D", *terms])
    return features_df.filter("NOT known").selectExpr(
        *output_cols, f"1 / (1 + exp(-({log_odds}))) AS risk"
    )


def _with_features(orders_df: DataFrame, overall_rate: float) -> DataFrame:
    """Add ``features``: the logs of order value, line count and past cancellation rate, plus one-hot weekday."""
    # Pre-aggregate by customer and day, so the calendar length bounds each window partition even under skew.
    daily_df = orders_df.groupBy("customer_key", "day").agg(
        F.expr("count_if(known) AS placed"),
        F.expr("count_if(known AND cancelled) AS dropped"),
    )
    history_window = (
        Window.partitionBy("customer_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = daily_df.withColumns(
        {name: F.sum(name).over(history_window) for name in ("placed", "dropped")}
    ).fillna(0)
    feature_exprs = [
        "ln(1 + greatest(double(order_total), 0))",
        "ln(lines)",
        f"ln((dropped + {_RATE_PRIOR_ORDERS * overall_rate}D) / (placed + {_RATE_PRIOR_ORDERS}))",
        *(f"double(pmod(day, 7) = {weekday})" for weekday in range(1, 7)),
    ]
    return lookup(orders_df, history_df, ["customer_key", "day"]).selectExpr(
        "order_id",
        "order_total",
        "cancelled",
        "known",
        f"array({', '.join(feature_exprs)}) AS features",
    )
