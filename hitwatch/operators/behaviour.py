"""Score IP addresses on behavioural features, without a fixed request threshold."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from hitwatch.concurrency import run_concurrently
from hitwatch.functions.bots import is_tagged
from hitwatch.operators.bots import drop_null_ips
from hitwatch.operators.forest import CONTAMINATION, IsolationForest
from hitwatch.operators.series import is_page_view
from hitwatch.operators.traffic import is_night
from hitwatch.sources.schemas import PAGE_NUMBER, SESSION
from hitwatch.sources.workspace import stage

FOLDS = 3

# Decimal places for weights and scores. Rounding masks floating-point noise from summation order,
# making reruns reproducible, and bounds the number of distinct scores.
DECIMALS = 5


def _volume_features() -> dict[str, Column]:
    return {
        "requests": count("*"),
        "sessions": count_distinct(SESSION),
        "urls": count_distinct("url"),
        "agents": count_distinct("ua_header"),
        "night_requests": count_if(is_night()),
    }


def _behaviour_features() -> dict[str, Column]:
    """Return timing, session, event type and page features, excluding self-reported client data."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    event = col("event")
    seconds_active = coalesce((F.max("ts") - F.min("ts")).cast("long"), lit(0))
    return {
        "log_requests": log(count("*")),
        "log_seconds_active": log1p(seconds_active),
        "hours_of_day": bit_count(coalesce(F.expr("bit_or(1 << hour(ts))"), lit(0))),
        "night_share": fraction_where(is_night()),
        "page_view_share": fraction_where(is_page_view()),
        "interaction_share": fraction_where(event.isin("scroll", "click", "share")),
        "video_share": fraction_where(event.startswith("video")),
        "heartbeat_share": fraction_where(event == "heartbeat"),
        "no_session_share": fraction_where(coalesce(col(SESSION) == "", lit(True))),
        "session_start_share": fraction_where(is_page_view() & (col(PAGE_NUMBER) == 1)),
        "first_page_share": fraction_where(col(PAGE_NUMBER) == 1),
        "deep_page_share": fraction_where(col(PAGE_NUMBER) > 5),
        "no_content_share": fraction_where(col("node_id").isNull()),
    }


def _aggregate_by_ip(events: DataFrame, aggregations: dict[str, Column]) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return drop_null_ips(events).groupBy("ip").agg(*agg_exprs)


def score_anomalies(
    events: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return per-IP volume features with the isolation forest ``score`` and ``is_anomaly`` flag."""
    features = _volume_features()
    forest = IsolationForest(list(features), contamination)
    return forest.fit(_aggregate_by_ip(events, features), "ip")[1].drop("cutoff")


def score_bot_likeness(events: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Score each IP from 0 to 1 by how closely its behaviour matches that of tagged IPs.

    ``is_tagged`` is true if more than half of an IP's events are tagged. IPs are hashed into folds
    and each fold is scored by a logistic regression trained on the others, so a high ``bot_score``
    for an untagged IP reflects its behaviour rather than label leakage.
    """
    features = _behaviour_features()
    label_aggs = {
        "requests": count("*"),
        "is_tagged": 2 * count_if(is_tagged()) > count("*"),
    }
    fold = col("fold")
    ip_features = stage(
        _aggregate_by_ip(events, label_aggs | features).withColumn(
            "fold", pmod(xxhash64("ip"), num_folds)
        ),
        **{
            str(held_out): avg(when(fold != held_out, col("is_tagged").cast("int")))
            for held_out in range(num_folds)
        },
    )
    score_exprs = run_concurrently(
        events.sparkSession,
        {
            held_out: partial(
                _train_classifier,
                ip_features.rows.where(fold != int(held_out)),
                features,
                prior,
            )
            for held_out, prior in ip_features.metrics.items()
        },
    )
    score = coalesce(
        *(when(fold == int(held_out), expr) for held_out, expr in score_exprs.items())
    )
    return ip_features.rows.select(
        "ip", *label_aggs, F.round(score, DECIMALS).alias("bot_score")
    )


def _train_classifier(
    training: DataFrame, features: dict[str, Column], tagged_share: float | None
) -> Column:
    """Fit a logistic regression and return it as a Column, or a constant if a class is missing."""
    if tagged_share in (None, 0, 1):
        return lit(float(tagged_share or 0))
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        assembled_df.withColumn("label", col("is_tagged").cast("double"))
    )
    weights = [round(float(weight), DECIMALS) for weight in model.coefficients]
    intercept = round(model.intercept, DECIMALS)
    margin = sum(
        (col(name) * weight for name, weight in zip(features, weights)), intercept
    )
    return 1 / (1 + exp(-margin))


def area_under_roc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC, which is null unless both classes are present.

    The unpartitioned window covers only distinct scores, so at most ``10 ** DECIMALS + 1`` rows.
    """
    negatives_below = (
        F.sum("untagged").over(Window.orderBy("bot_score")) - col("untagged") / 2
    )
    num_pairs = F.sum("tagged").cast("double") * F.sum("untagged")
    return (
        scored_df.groupBy("bot_score")
        .agg(
            count_if("is_tagged").alias("tagged"),
            count_if(~col("is_tagged")).alias("untagged"),
        )
        .withColumn("wins", col("tagged") * negatives_below)
        .agg(
            F.sum("tagged").alias("tagged"),
            F.sum("untagged").alias("untagged"),
            try_divide(F.sum("wins"), num_pairs).alias("area_under_roc"),
        )
    )
