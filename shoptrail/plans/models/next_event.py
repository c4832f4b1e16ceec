"""Prediction of a visitor's next event type, including session exit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from shoptrail.functions.text import null_to_empty
from shoptrail.functions.times import date_to_epoch
from shoptrail.operators.sessions import SESSION_GAP_SECONDS, with_adjacent_events
from shoptrail.operators.skew import skew_join
from shoptrail.plans.models.propensity import TRAINING_CUTOFF_DATE
from shoptrail.plans.visits.flows import EXIT, START
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize


def predict_next_events(
    events: DataFrame, learn_before: date, min_examples: int = 20
) -> DataFrame:
    """Predict the next event type from ``learn_before`` on, using each context's most frequent outcome before that date.

    The context is the last two event types if that pair occurred at least ``min_examples`` times. Otherwise
    the model backs off to the last event type, or to the overall most frequent outcome if that type is unseen.
    """
    cutoff = date_to_epoch(learn_before)
    with_adjacent = with_adjacent_events(
        events.withColumn("collection", null_to_empty("collection")), ["collection"]
    )
    transitions = with_adjacent.selectExpr(
        f"if(time_stamp >= {cutoff}, _id, NULL) AS _id",
        # Whether a session continues is only known once the session gap has elapsed.
        f"time_stamp + {SESSION_GAP_SECONDS} < {cutoff} AS is_example",
        f"coalesce(before.collection, '{START}') AS previous",
        "collection AS current",
        f"coalesce(after.collection, '{EXIT}') AS actual_next",
    )
    transitions = materialize(transitions, "steps")
    examples = materialize(
        transitions.where("is_example")
        .groupBy("previous", "current", "actual_next")
        .count(),
        "examples",
    )

    predicted = transitions.where("_id IS NOT NULL")
    for name, context_cols, min_count in (
        ("by_two", ["previous", "current"], min_examples),
        ("by_one", ["current"], 1),
    ):
        lookup = _get_most_likely_outcomes(examples, context_cols).where(
            col("seen") >= min_count
        )
        lookup = lookup.selectExpr(
            *context_cols, f"seen AS seen_{name}", f"guess AS {name}"
        )
        predicted = skew_join(
            predicted,
            materialize(lookup, "guesses"),
            context_cols,
            f"seen_{name}",
            "left",
        )
    prediction = coalesce(
        "by_two",
        "by_one",
        _get_most_likely_outcomes(examples, []).select("guess").scalar(),
    )
    return predicted.withColumn("guess", prediction).select(
        "_id", "actual_next", "guess.*"
    )


def _get_most_likely_outcomes(
    examples: DataFrame, context_cols: list[str]
) -> DataFrame:
    """Return each context's count (``seen``) and its most frequent outcome with a smoothed probability."""
    outcomes = examples.groupBy(*context_cols, "actual_next").agg(
        F.sum("count").alias("times")
    )
    prediction_sql = f"""named_struct(
        'predicted_next', coalesce(min_by(actual_next, (-times, actual_next)), '{EXIT}'),
        'probability', (coalesce(max(times), 0) + 1) / (coalesce(sum(times), 0) + 2))"""
    return outcomes.groupBy(*context_cols).agg(
        F.sum("times").alias("seen"), expr(prediction_sql).alias("guess")
    )


def next_event_prediction(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Return the predicted and actual next event type for each event from the training cutoff on."""
    return predict_next_events(read_events(spark, data_dir), learn_before)
