"""Clickstream jobs for a web shop. Each location is an option or the environment variable SHOPTRAIL_<NAME>."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from shoptrail import workspace
from shoptrail.errors import ShoptrailError
from shoptrail.functions.prices import locale_price, stripped_price
from shoptrail.plans.exports.behaviour import run_export_job
from shoptrail.plans.exports.dumps import run_dump_conversion_job, run_dump_export_job
from shoptrail.plans.loading.documents import run_load_job
from shoptrail.plans.loading.dumps import run_restore_job
from shoptrail.plans.publishing.chain import run_chain_job
from shoptrail.plans.publishing.publisher import run_publish_job, run_resume_job
from shoptrail.plans.quality.dumps import run_dump_audit_job
from shoptrail.plans.quality.inventory import run_inventory_job
from shoptrail.plans.quality.readiness import EXPECTED_DATASETS, run_readiness_job
from shoptrail.plans.quality.repair import run_repair_job
from shoptrail.plans.revenue.incremental import run_incremental_revenue_job
from shoptrail.plans.revenue.totals import run_revenue_job
from shoptrail.queries import QUERIES
from shoptrail.session import create_session
from shoptrail.settings import ENVIRONMENT_PREFIX, Settings
from shoptrail.sources.files import write_folder
from shoptrail.streaming.jobs import STREAM_NAMES, start_stream

log = logging.getLogger("shoptrail")

_SETTINGS_METADATA = {setting.name: setting.metadata for setting in fields(Settings)}


def _run_export(spark: SparkSession, settings: Settings, **options) -> None:
    export = run_export_job(spark, settings, **options)
    if export.example:
        print(f"One of the {export.count} records:\n{export.example}")


def _run_query(spark: SparkSession, settings: Settings, name: str) -> None:
    settings.require("data")
    result_df = QUERIES[name](spark, settings.data)
    if settings.output:
        log.info(
            "Wrote %d rows to %s",
            write_folder(result_df, settings.output),
            settings.output,
        )
    else:
        result_df.show(truncate=False)


def _run_stream(
    spark: SparkSession, settings: Settings, name: str, interval: str | None
) -> None:
    start_stream(spark, name, settings, interval).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Job-specific options become the job's keyword arguments."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(
        name: str, job: Callable, settings: str, help_text: str, **kwargs
    ) -> argparse.ArgumentParser:
        # Read secrets only from the environment, since command-line arguments are visible to other users.
        secrets = [
            ENVIRONMENT_PREFIX + name.upper()
            for name in settings.split()
            if _SETTINGS_METADATA[name]["secret"]
        ]
        kwargs.setdefault(
            "epilog",
            (
                f"Also read from the environment: {', '.join(secrets)}"
                if secrets
                else None
            ),
        )
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.set_defaults(job=job)
        for setting in settings.split():
            if not _SETTINGS_METADATA[setting]["secret"]:
                subparser.add_argument(
                    f"--{setting.replace('_', '-')}",
                    help=_SETTINGS_METADATA[setting]["meaning"],
                )
        return subparser

    target = "target database_user database_password"

    locations = f"data documents collection topic dumps {target}"
    check = add_job(
        "check",
        run_readiness_job,
        locations,
        "count datasets, and fail if one is missing",
    )
    check.add_argument("names", nargs="*", default=EXPECTED_DATASETS, metavar="DATASET")
    inventory = add_job(
        "inventory",
        run_inventory_job,
        "data",
        "find and count whatever datasets a folder holds",
    )
    inventory.add_argument(
        "required",
        nargs="*",
        metavar="DATASET",
        help="fail if this one is not among them",
    )

    load = add_job(
        "load",
        run_load_job,
        "documents collection quarantine",
        "validate documents and store them",
    )
    load.add_argument(
        "--upsert",
        action="store_true",
        help="let the latest document replace a stored event",
    )

    publish = add_job(
        "publish",
        run_publish_job,
        "collection topic",
        "send every stored event to the topic",
    )
    publish.add_argument(
        "--count-only", action="store_true", help="send nothing; needs no topic"
    )
    add_job(
        "resume",
        run_resume_job,
        "collection topic",
        "send the stored events that the topic lacks",
    )

    revenue = add_job(
        "revenue",
        run_revenue_job,
        f"topic {target}",
        "build the revenue table from the whole topic",
    )
    revenue.add_argument(
        "--upsert",
        action="store_true",
        help="replace the rows of products that are in the table",
    )
    revenue.add_argument(
        "--quoted-ids",
        action="store_true",
        help="accept product ids that are strings of digits",
    )
    revenue.add_argument(
        "--locale-prices",
        dest="read_price",
        action="store_const",
        const=locale_price,
        default=stripped_price,
        help="read decimal commas and minus signs",
    )
    add_revenue = add_job(
        "add-revenue",
        run_incremental_revenue_job,
        "topic target",
        "add new messages to the revenue table",
    )
    add_revenue.add_argument(
        "--runs",
        type=int,
        default=1,
        help="how often to commit on the way through the backlog",
    )

    add_job(
        "chain",
        run_chain_job,
        f"documents collection quarantine topic {target}",
        "load, publish and sum up",
    )

    export = add_job(
        "export",
        _run_export,
        "collection output salt",
        "write the behaviour fields as JSON Lines",
    )
    export.add_argument(
        "--device-share", type=float, help="export only this share of the devices"
    )
    export.add_argument(
        "--pseudonymise",
        action="store_true",
        help="replace identifiers by tokens; needs a salt",
    )

    add_job(
        "audit-dumps",
        run_dump_audit_job,
        "dumps output",
        "write the state of each dump file as JSON Lines",
    )
    add_job(
        "export-dumps",
        run_dump_export_job,
        "dumps output quarantine",
        "export the behaviour fields from dumps",
    )
    add_job(
        "convert-dumps",
        run_dump_conversion_job,
        "dumps output quarantine",
        "convert whole dumps to JSON Lines",
    )
    add_job(
        "repair-dumps",
        run_repair_job,
        "dumps output quarantine",
        "archive the well-formed documents of dumps",
    )
    add_job(
        "restore",
        run_restore_job,
        "dumps collection quarantine",
        "insert the dumped events that are not stored",
    )

    stream = add_job(
        "stream",
        _run_stream,
        f"topic documents events {target} output quarantine checkpoint",
        "keep a table current",
    )
    stream.add_argument("name", choices=STREAM_NAMES)
    stream.add_argument(
        "--interval",
        help="keep running and look for input this often, such as '1 minute'",
    )

    query = add_job(
        "query",
        _run_query,
        "data output",
        "run a report on a data folder, and show its first rows or write all as Parquet",
        epilog="\n".join(
            f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
            for name, query_fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. Return 0 on success, or log the error and return 1 on a ``ShoptrailError``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    settings = Settings.from_environment(
        **{name: options.pop(name, None) for name in _SETTINGS_METADATA}
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        with workspace.scope(spark):
            job(spark, settings, **options)
    except ShoptrailError as error:
        log.error("%s", error)
        return 1
    return 0
