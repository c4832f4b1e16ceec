"""Match cart additions to subsequent orders, regardless of which event arrives first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_order, with_event_order
from shoptrail.functions.times import DAY, HOUR, period_index
from shoptrail.operators.keys import upsert_by_key
from shoptrail.operators.orders import product_actions
from shoptrail.operators.temporal import asof_join_forward
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_partitions
from shoptrail.sources.files import append_partitioned, get_partition_values
from shoptrail.sources.tables import DailyTable
from shoptrail.streaming.runner import RunConfig, replay_events
from shoptrail.workspace import create_work_folder, write_intermediate

_DEVICE_PRODUCT_KEYS = ["device_id", "product_id"]
_CELL_KEYS = [*_DEVICE_PRODUCT_KEYS, "cell"]
_ACTION_FIELDS = {
    "device_id": "string",
    "product_id": "string",
    "cell": "bigint",
    "time_stamp": "bigint",
    "_id": "string",
    "is_order": "boolean",
}


def matches_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the matches table: one row per cart addition, partitioned by day."""
    fields = {
        "add_id": "string",
        **dict.fromkeys(_DEVICE_PRODUCT_KEYS, "string"),
        "order_id": "string",
        "seconds_to_order": "bigint",
    }
    return DailyTable(spark, path, fields)


def start_cart_matching(
    events: DataFrame, table: DailyTable, run: RunConfig, within: int = HOUR
) -> StreamingQuery:
    """Match each cart addition to the first order for the same device and product in the next ``within`` seconds.

    Unmatched additions have null order columns.

    A stream-stream join would either drop late events or emit every pair. Instead, additions and ordered
    products are logged under the checkpoint folder by time bucket (``cell``), with orders replicated to the
    previous bucket. Each bucket then contains every candidate match for its additions, so a batch recomputes
    only the affected buckets, reading and rewriting only their day partitions. A retried batch logs duplicate
    actions, which does not affect the matches.
    """
    action_log_path = f"{run.checkpoint}/actions"
    event_bucket = period_index("time_stamp", within)
    buckets = when(is_order(), array(event_bucket - 1, event_bucket)).otherwise(
        array(event_bucket)
    )
    actions = product_actions(events, EventType.CART_ADDITION, EventType.ORDER).select(
        *_DEVICE_PRODUCT_KEYS,
        explode(buckets).alias("cell"),
        "time_stamp",
        "_id",
        is_order().alias("is_order"),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        new_actions = write_intermediate(
            batch_df.withColumn("day", _cell_to_day(col("cell"), within)),
            "cart-actions",
        )
        if new_actions.size:
            days = get_partition_values(new_actions.rows, "day")
            append_partitioned(new_actions.rows, action_log_path, "day")
            logged_actions = read_partitions(
                batch_df.sparkSession, action_log_path, _ACTION_FIELDS, "day", days
            )
            affected_actions = write_intermediate(
                logged_actions.join(
                    new_actions.rows.select(_CELL_KEYS).distinct(),
                    _CELL_KEYS,
                    "left_semi",
                ),
                "touched-cells",
            )
            matches = write_intermediate(
                _match_additions_to_orders(affected_actions.rows, within),
                "matches",
                replaces=affected_actions,
            )
            if days := get_partition_values(matches.rows, "day"):
                table.replace_days(
                    upsert_by_key(table.read_days(days), matches.rows, "add_id"), days
                )
            matches.discard()
        new_actions.discard()

    return run.start(actions, write_batch)


def _cell_to_day(cell: Column, within: int) -> Column:
    return period_index(cell * within, DAY)


def _match_additions_to_orders(actions: DataFrame, within: int) -> DataFrame:
    day = _cell_to_day(col("cell"), within).alias("day")
    additions = (
        actions.where("NOT is_order")
        .select(*_DEVICE_PRODUCT_KEYS, "time_stamp", "_id", day)
        .distinct()
    )
    orders = actions.where("is_order").select(
        *_DEVICE_PRODUCT_KEYS, "time_stamp", with_event_order().alias("first_order")
    )
    return asof_join_forward(
        additions, orders, _DEVICE_PRODUCT_KEYS, within
    ).selectExpr(
        "_id AS add_id",
        *_DEVICE_PRODUCT_KEYS,
        "first_order._id AS order_id",
        "first_order.time_stamp - time_stamp AS seconds_to_order",
        "day",
    )


def stream_cart_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events into a new table of cart-to-order matches and return its rows."""
    work_dir = create_work_folder(spark, "cart-stream")
    table = matches_table(spark, f"{work_dir}/matches")
    events = replay_events(
        spark,
        data_dir,
        "_id",
        *_DEVICE_PRODUCT_KEYS,
        "time_stamp",
        "collection",
        "cart_products",
    )
    start_cart_matching(
        events, table, RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return table.read()
