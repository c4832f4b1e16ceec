"""Purchase propensity: the probability that a session converts, estimated at its first event."""

import json
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    from_json,
    isnotnull,
    isnull,
    lag,
    lit,
    log2,
    pmod,
    transform,
    weekday,
    when,
)

from shoptrail.functions.events import (
    campaign_source,
    is_order,
    is_event_type,
    with_event_order,
)
from shoptrail.functions.text import is_non_empty
from shoptrail.functions.times import HOUR, date_to_epoch, utc_date
from shoptrail.operators.sessions import SessionMetric, sessionize
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize, write_intermediate

TRAINING_CUTOFF_DATE = date(2024, 10, 28)

# Some features are free text. Hashing into a fixed number of buckets gives every value a weight at any cardinality.
_NUM_HASH_FEATURES = 1 << 16


def build_session_features(events: DataFrame) -> DataFrame:
    """Return one row per session with its ``order_time`` and the features (``traits``) known at session start."""
    entry_fields = with_event_order(
        "collection",
        "show_recommendation",
        campaign_source().alias("source"),
        is_non_empty("user_id_db").alias("signed_in"),
        col("user_agent").contains("Mobile").alias("mobile"),
    )
    sessions = sessionize(
        events,
        first=SessionMetric(F.min, entry_fields),
        order_time=SessionMetric(F.min, when(is_order(), col("time_stamp"))),
        added=SessionMetric(F.max, is_event_type(EventType.CART_ADDITION)),
    )
    window = Window.partitionBy("device_id").orderBy("session_no")
    features = {
        "entry": col("first.collection"),
        "source": col("first.source"),
        "signed_in": col("first.signed_in"),
        "mobile": col("first.mobile"),
        "gets_recommendations": col("first.show_recommendation"),
        "weekend": weekday(utc_date("start_time")) >= 5,
        "earlier_visits": _log2_bucket(col("session_no") - 1),
        "earlier_orders": _log2_bucket(
            count("order_time").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        "left_a_cart": lag(col("added") & isnull("order_time")).over(window),
        "hours_away": _log2_bucket(
            (col("start_time") - lag("end_time").over(window)) / HOUR
        ),
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return sessions.select(
        "device_id", "start_time", "order_time", array(*tokens).alias("traits")
    )


def _log2_bucket(value: Column) -> Column:
    return floor(log2(value + 1))


def score_sessions(
    events: DataFrame, learn_before: date, reg_param: float = 0.02
) -> DataFrame:
    """Fit a logistic regression on data before ``learn_before`` and score the sessions from that date on.

    Sessions with identical features and label are aggregated into one weighted example, so the optimizer
    iterates over far fewer rows than there are sessions.
    """
    cutoff = date_to_epoch(learn_before)
    is_training = col("start_time") < cutoff
    label = when(col("order_time") < cutoff, 1.0).otherwise(0.0)
    sessions = write_intermediate(
        build_session_features(events),
        "visits",
        base_rate=avg(when(is_training, label)),
    )
    base_rate = sessions.measures["base_rate"] or 0.0
    examples = (
        sessions.rows.where(is_training).groupBy("traits", label.alias("label")).count()
    )
    score = (
        _fit_probability_expr(materialize(examples, "examples"), reg_param)
        if 0 < base_rate < 1
        else lit(base_rate)
    )
    return sessions.rows.where(~is_training).select(
        "device_id",
        "start_time",
        isnotnull("order_time").alias("purchased"),
        score.alias("score"),
    )


def _fit_probability_expr(examples: DataFrame, reg_param: float) -> Column:
    """Fit the model and return it as a column expression over ``traits``, so scoring needs no feature vectors."""
    buckets = transform(
        "traits", lambda feature: pmod(F.hash(feature), lit(_NUM_HASH_FEATURES))
    )
    used_buckets = sorted(
        bucket for (bucket,) in examples.select(explode(buckets)).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, used_buckets)), inputCol="slots", outputCol="features"
    )
    encoded = encoder.transform(
        examples.withColumn("slots", buckets.cast("array<string>"))
    )
    model = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-5).fit(
        encoded
    )
    bucket_weights = np.bincount(
        used_buckets, model.coefficients.toArray(), _NUM_HASH_FEATURES
    )
    weights = from_json(lit(json.dumps(bucket_weights.tolist())), "array<double>")
    terms = transform(buckets, lambda bucket: weights[bucket])
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))


def purchase_propensity(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Return the purchase probability and actual outcome for each session from the training cutoff on."""
    return score_sessions(read_events(spark, data_dir), learn_before)
