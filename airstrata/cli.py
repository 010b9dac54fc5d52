"""Build and inspect the layers of an air-quality sensor fleet."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airstrata.config import DEFAULT_ENVIRONMENT, JobPaths, resolve_job_paths
from airstrata.errors import reported
from airstrata.models import queries as models
from airstrata.plans import queries as plans
from airstrata.plans.full_load import SHOWN_ROWS, Lakehouse, run_environment
from airstrata.plans.refresh import PartitionRefresh
from airstrata.quality import queries as quality
from airstrata.reports import queries as reports
from airstrata.session import session_builder
from airstrata.sources.landing import read_catalog_csv, stream_sensor_files
from airstrata.storage.filesystem import escape_glob
from airstrata.storage.workspace import materialize
from airstrata.streaming.devices import (
    AlertsStream,
    LatestReadingStream,
    SessionsStream,
)
from airstrata.streaming.job import StreamJob
from airstrata.streaming.layers import FeedStream, MedallionStream
from airstrata.streaming.timely import TimelyReadingsStream
from airstrata.streaming.windows import ExposureStream, HourlyMeansStream
from airstrata.timeseries import queries as timeseries

StreamJobFactory = Callable[[SparkSession, JobPaths], StreamJob]

# The streaming jobs that read the landing folder, and those that follow what "feed" stores.
LANDING_STREAMS: dict[str, StreamJobFactory] = {
    "layers": lambda spark, paths: MedallionStream(
        spark, paths, snapshot_catalog(spark, paths)
    ),
    "feed": lambda spark, paths: FeedStream(spark, f"{paths.bronze}/feed"),
}
FEED_STREAMS: dict[str, StreamJobFactory] = {
    "dedup": lambda spark, paths: TimelyReadingsStream(spark, f"{paths.silver}/timely"),
    "hourly": lambda spark, paths: HourlyMeansStream(
        spark, f"{paths.gold}/hourly", snapshot_catalog(spark, paths)
    ),
    "exposure": lambda spark, paths: ExposureStream(spark, f"{paths.gold}/exposure"),
    "sessions": lambda spark, paths: SessionsStream(spark, f"{paths.gold}/sessions"),
    "latest": lambda spark, paths: LatestReadingStream(spark, f"{paths.gold}/latest"),
    "alerts": lambda spark, paths: AlertsStream(spark, f"{paths.gold}/alerts"),
}
STREAMS = LANDING_STREAMS | FEED_STREAMS


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    options = build_parser().parse_args(arguments)
    if options.command is None:
        for name, query in get_table_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    with session_builder("airstrata").getOrCreate() as spark:
        options.command(spark, options)


def get_table_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that runs on the tables of a data folder, by name."""
    return {
        name: function
        for module in (plans, quality, reports, timeseries, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def snapshot_catalog(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The catalog as it is now, so that replacing its file cannot disturb a running stream."""
    return materialize(read_catalog_csv(spark, paths.catalog_csv), "catalog")


def full_load(spark: SparkSession, options: Namespace) -> None:
    """Rebuild bronze, silver and gold from all files so far, and show the first rows of gold."""
    located = options.env, options.base, options.settings
    run_environment(spark, *located, options.run_id, options.validate)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the sensor files that are new to the growing bronze table."""
    paths = resolve_job_paths(options.env, options.base, options.settings)
    bronze = Lakehouse(spark, paths).growing_bronze
    print(f"Loaded {bronze.load_new_files(paths.landing)} files")
    if options.archive:
        print(
            f"Archived {bronze.archive_loaded_files(paths.landing, options.archive)} files"
        )
    if options.refresh:
        devices = read_catalog_csv(spark, paths.catalog_csv)
        print(
            f"Applied {PartitionRefresh(spark, paths).catch_up(bronze.table, devices)} loads"
        )
    if options.compact:
        bronze.table.compact()


def validate(spark: SparkSession, options: Namespace) -> None:
    """Sort the landed lines into readings and a quarantine, and count the reasons."""
    paths = resolve_job_paths(options.env, options.base, options.settings)
    _, bad = Lakehouse(spark, paths).validate_lines()
    bad.groupBy("reason").count().orderBy("reason").show()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming where it last stopped."""
    paths = resolve_job_paths(options.env, options.base, options.settings)
    job = STREAMS[options.job](spark, paths)
    if options.job in LANDING_STREAMS:
        job.start(
            stream_sensor_files(spark, paths.landing), options.every
        ).awaitTermination()
    else:
        job.run(STREAMS["feed"](spark, paths).follow(), options.every)
    job.read().show(SHOWN_ROWS)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a check, report or model on the tables of a data folder."""
    result = get_table_queries()[options.name](spark, options.data_dir)
    if options.output:
        with reported(f"write {options.output}"):
            result.write.parquet(options.output, mode="errorifexists")
        result = spark.read.parquet(escape_glob(options.output))
    result.show(SHOWN_ROWS)


def build_parser() -> ArgumentParser:
    """Describe the command line."""
    located = ArgumentParser(add_help=False)
    located.add_argument(
        "--env", default=DEFAULT_ENVIRONMENT, help="DEV, STG or PRD; else DEV"
    )
    located.add_argument(
        "--base", default=".", help="folder that holds dev/, stg/ and prd/"
    )
    located.add_argument(
        "--settings", help="INI file that overrides an environment's paths"
    )

    root = ArgumentParser(prog="airstrata", description=__doc__)
    commands = root.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., None], *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    loading = add(full_load, located)
    loading.add_argument("--run-id", help="repeat a stopped run's id to resume it")
    loading.add_argument(
        "--validate", action="store_true", help="keep bad lines out of silver"
    )
    ingesting = add(ingest, located)
    ingesting.add_argument(
        "--archive", help="move loaded files out of the landing, to here"
    )
    ingesting.add_argument(
        "--refresh", action="store_true", help="update silver and gold too"
    )
    ingesting.add_argument(
        "--compact", action="store_true", help="merge small files afterwards"
    )
    add(validate, located)
    streaming = add(stream, located)
    streaming.add_argument(
        "job", choices=STREAMS, help="all but 'layers' read what 'feed' stores"
    )
    streaming.add_argument(
        "--every", help="batch interval, such as '10 minutes'; else catch up"
    )
    querying = add(query)
    querying.add_argument("name", choices=get_table_queries(), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="store the result as Parquet in this new folder"
    )
    commands.add_parser("list", help="Name and describe the queries.").set_defaults(
        command=None
    )
    return root
