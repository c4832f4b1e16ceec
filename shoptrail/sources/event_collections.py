"""Access the event collection in MongoDB, a JSON export or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from shoptrail.operators.documents import to_events
from shoptrail.schemas import EVENT_FIELDS, to_ddl
from shoptrail.sources.datasets import read_dataset, read_files
from shoptrail.sources.tables import FolderTable

_JSON_PREFIX = "json:"

# Matches an Extended JSON integer wrapper. It cannot match inside a string, where quotes are escaped.
_TAGGED_INTEGER = r'\{\s*"\$number(?:Int|Long)"\s*:\s*"(-?(?:0|[1-9][0-9]*))"\s*\}'


def collection_table(spark: SparkSession, path: str) -> FolderTable:
    """Return an event table that the load jobs can write to."""
    return FolderTable(spark, path, EVENT_FIELDS)


def read_collection(spark: SparkSession, location: str) -> DataFrame:
    """Read all events in a collection using the declared schema, with ObjectIds as hex strings.

    ``location`` is one of:

    - ``mongodb://HOST/DATABASE.NAME``, which requires the MongoDB Spark connector;
    - ``json:FOLDER``, a database export with one Extended JSON document per line, where blank
      lines are skipped and a malformed line fails the job that reads it;
    - a folder written by the load jobs, or plain Parquet files.

    Raises ``MissingDatasetError`` if the files do not exist.
    """
    if location.startswith(("mongodb://", "mongodb+srv://")):
        return (
            spark.read.format("mongodb")
            .option("connection.uri", location)
            .schema(to_ddl(EVENT_FIELDS))
            .load()
        )
    if location.startswith(_JSON_PREFIX):
        lines = read_files(
            spark, location.removeprefix(_JSON_PREFIX), {"doc_json": "string"}, "text"
        )
        non_blank_lines = lines.where(col("doc_json").rlike(r"\S"))
        return to_events(
            non_blank_lines.select(
                regexp_replace("doc_json", _TAGGED_INTEGER, "$1").alias("doc_json")
            )
        )
    return read_dataset(spark, location, EVENT_FIELDS)
