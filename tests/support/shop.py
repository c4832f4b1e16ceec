"""Builders for shop dataset rows and data directories. All IDs, addresses and URLs are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.schemas import EVENT_FIELDS, TOTAL_COLUMNS

MONDAY_EPOCH_SECONDS = 1_727_049_600

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_OPTIONS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(
            ["option_label", "option_id", "value_label", "value_id"], pa.string()
        )
    )
)
_CART_ITEM_FIELDS = {
    "product_id": pa.string(),
    "amount": pa.int32(),
    "price": pa.string(),
    "currency": pa.string(),
}
_NON_STRING_FIELD_TYPES = {
    "time_stamp": pa.int64(),
    "recommendation": pa.bool_(),
    "option": _OPTIONS_TYPE,
    "cart_products": pa.list_(pa.struct(_CART_ITEM_FIELDS | {"option": _OPTIONS_TYPE})),
}
SCHEMAS = {
    "shop_events": pa.schema(
        {name: _NON_STRING_FIELD_TYPES.get(name, pa.string()) for name in EVENT_FIELDS}
    ),
    "raw_documents": pa.schema(
        {"line_id": pa.int64(), "received_at": _TIMESTAMP_TYPE, "doc_json": pa.string()}
    ),
    "topic_messages": pa.schema(
        {
            "partition_id": pa.int64(),
            "msg_offset": pa.int64(),
            "topic": pa.string(),
            "broker_time": _TIMESTAMP_TYPE,
            "msg_key": pa.binary(),
            "msg_value": pa.binary(),
        }
    ),
    "dump_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_path": pa.string(),
            "modified_at": _TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
    "stored_totals": pa.schema(
        {"product_id": pa.int64()} | dict.fromkeys(TOTAL_COLUMNS, pa.decimal128(18, 2))
    ),
}
SCHEMAS["legacy_dumps"] = SCHEMAS["dump_files"]

_id_counter = count(1)


def to_utc_datetime(epoch_seconds):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def make_event(collection="view_home", at=0, device_id="d1", **fields):
    """Build a valid event timestamped ``at`` seconds after ``MONDAY_EPOCH_SECONDS``. IDs increase with each call."""
    defaults = {
        "_id": f"e{next(_id_counter):08d}",
        "time_stamp": MONDAY_EPOCH_SECONDS + at,
        "current_url": "https://shop.example/",
    }
    return defaults | {"collection": collection, "device_id": device_id} | fields


def item(product_id=1, amount=1, price="10.00", currency="$", **fields):
    return {
        "product_id": product_id,
        "amount": amount,
        "price": price,
        "currency": currency,
    } | fields


def make_order(*items, **fields):
    return make_event(
        **{"collection": "checkout_success", "cart_products": list(items)} | fields
    )


def message(payload, partition_id=0, at=0, **fields):
    """Build a topic message with the next offset. Payloads other than bytes or None are serialized as JSON."""
    value = (
        payload
        if payload is None or isinstance(payload, bytes)
        else json.dumps(payload).encode()
    )
    metadata = {
        "partition_id": partition_id,
        "msg_offset": next(_id_counter),
        "topic": "product_views",
    }
    return (
        metadata
        | {
            "broker_time": to_utc_datetime(MONDAY_EPOCH_SECONDS + at),
            "msg_value": value,
        }
        | fields
    )


def make_feed_line(line_id, document, at=0):
    """Build a feed line. Documents other than strings or None are serialized as JSON."""
    doc_json = (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )
    return {
        "line_id": line_id,
        "received_at": to_utc_datetime(MONDAY_EPOCH_SECONDS + at),
        "doc_json": doc_json,
    }


def make_dump_file(file_id, content, at=0):
    metadata = {"file_id": file_id, "file_path": f"dumps/{file_id}.bson"}
    return metadata | {
        "modified_at": to_utc_datetime(MONDAY_EPOCH_SECONDS + at),
        "content": content,
    }


def table(dataset, rows):
    return pa.Table.from_pylist(list(rows), SCHEMAS[dataset])


def create_dataset_df(spark, dataset, rows):
    return spark.createDataFrame(table(dataset, rows))


def create_df_from_tuples(spark, columns, rows):
    """Create a DataFrame from tuples and a space-separated string of column names."""
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns.split()))


def append_parquet_file(directory, dataset, rows):
    """Write dataset rows to a new Parquet file in a directory and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(dataset, rows), f"{directory}/file-{next(_id_counter)}.parquet"
    )
    return str(directory)


def write_shop(data_dir, **datasets):
    """Write all datasets to a data directory and return its path. Unspecified datasets are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, datasets.get(name, ())), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_dataset_rows(data_dir, dataset):
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist()
