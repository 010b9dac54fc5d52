"""Entry points that run the layer-building jobs on the tables in a data directory.

Jobs that persist data write under ``output_dir``, which defaults to a new directory in the
cluster's shared workspace, and return the persisted result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airstrata.config import JobPaths
from airstrata.operators.catalog import get_latest_export
from airstrata.operators.cleaning import clean_readings
from airstrata.operators.medallion import build_gold_from_bronze, bronze_to_silver
from airstrata.plans.backfill import BackfilledSilver
from airstrata.plans.batches import split_into_date_batches, split_latest_delivery
from airstrata.plans.catalog_changes import KnownDevices, build_catalog_history
from airstrata.plans.gold_variants import (
    build_gold_as_of,
    build_gold_from_complete_readings,
    compare_restated_groups,
)
from airstrata.plans.ingest import IncrementalBronze
from airstrata.plans.layouts import GOLD_LAYOUT
from airstrata.plans.refresh import PartitionRefresh
from airstrata.plans.running_gold import IncrementalGold
from airstrata.plans.seen import CleanReadings
from airstrata.plans.withdrawals import CorrectableLayers
from airstrata.sources.tables import (
    load_exports,
    load_readings_and_devices,
    load_readings,
)
from airstrata.storage.layers import write_and_read_back
from airstrata.storage.versioned import VersionedTable
from airstrata.storage.workspace import generate_output_path


def clean_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings with their month and device ``code``."""
    return clean_readings(load_readings(spark, data_dir))


def gold_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = "America/Sao_Paulo"
) -> DataFrame:
    """Build gold using month boundaries in the given reporting time zone."""
    return build_gold_from_bronze(
        *load_readings_and_devices(spark, data_dir), time_zone
    ).drop("readings")


def gold_complete_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build gold from complete readings and quarantine those with missing data."""
    incomplete_path = f"{_resolve_job_paths(spark, output_dir).silver}/incomplete"
    return build_gold_from_complete_readings(
        *load_readings_and_devices(spark, data_dir), incomplete_path
    )


def gold_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold using each device's area as of the reading date."""
    gold = build_gold_as_of(
        load_readings(spark, data_dir), load_exports(spark, data_dir)
    )
    return gold.drop("readings")


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold metrics that change when the current catalog replaces the latest export."""
    readings, devices = load_readings_and_devices(spark, data_dir)
    return compare_restated_groups(
        readings, old=get_latest_export(load_exports(spark, data_dir)), new=devices
    )


def clean_sensors_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int = 2,
) -> DataFrame:
    """Merge deliveries, oldest first, into a table of deduplicated readings."""
    clean_table = CleanReadings(
        spark, f"{_resolve_job_paths(spark, output_dir).silver}/merged"
    )
    for batch_id, batch_df in split_into_date_batches(
        load_readings(spark, data_dir), "received", max_batches
    ).items():
        clean_table.merge(batch_df, batch_id)
    return clean_table.read()


def gold_running_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int = 2,
) -> DataFrame:
    """Upsert deliveries into the numeric gold table and return its daily change log."""
    readings, devices = load_readings_and_devices(spark, data_dir)
    gold = IncrementalGold(
        spark, f"{_resolve_job_paths(spark, output_dir).gold}/running"
    )
    for batch_id, batch_df in split_into_date_batches(
        readings, "received", max_batches
    ).items():
        gold.apply(batch_df, devices, batch_id)
    return gold.read_changes()


def gold_partition_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest delivery to the stored layers and flag the ``refreshed`` gold rows."""
    readings, devices = load_readings_and_devices(spark, data_dir)
    day, history, latest_delivery = split_latest_delivery(readings)
    refresh = PartitionRefresh(spark, _resolve_job_paths(spark, output_dir))
    refresh.apply(history, devices, f"before-{day}")
    return refresh.gold_marking(refresh.apply(latest_delivery, devices, f"{day}")).drop(
        "readings"
    )


def gold_catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the layers from the latest export to the current catalog and flag refreshed rows."""
    readings, devices = load_readings_and_devices(spark, data_dir)
    refresh = PartitionRefresh(spark, _resolve_job_paths(spark, output_dir))
    refresh.adopt_catalog(get_latest_export(load_exports(spark, data_dir)))
    refresh.apply(readings, refresh.layers.bronze_devices.read(), "history")
    return refresh.gold_marking(refresh.adopt_catalog(devices)).drop("readings")


def gold_versioned_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish gold before and after the latest delivery and return both versions."""
    readings, devices = load_readings_and_devices(spark, data_dir)
    day, history, _ = split_latest_delivery(readings)
    gold = VersionedTable(
        spark, f"{_resolve_job_paths(spark, output_dir).gold}/published", GOLD_LAYOUT
    )
    gold.publish(build_gold_from_bronze(history, devices), f"before-{day}")
    gold.publish(build_gold_from_bronze(readings, devices), f"through-{day}")
    current_version = gold.version().number
    previous_df, current_df = (
        gold.read(version).select(lit(version).alias("version"), "*")
        for version in (current_version - 1, current_version)
    )
    return previous_df.unionByName(current_df).drop("readings")


def silver_backfill_new_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill silver for devices added since the latest export and return the new rows."""
    readings, devices = load_readings_and_devices(spark, data_dir)
    silver = BackfilledSilver(
        spark, f"{_resolve_job_paths(spark, output_dir).silver}/backfilled"
    )
    silver.extend_to(readings, get_latest_export(load_exports(spark, data_dir)))
    return silver.extend_to(readings, devices)


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = date(2023, 8, 14),
) -> DataFrame:
    """Build all layers, roll back one day's delivery, and report what was removed."""
    layers = CorrectableLayers(spark, _resolve_job_paths(spark, output_dir))
    return layers.load(*load_readings_and_devices(spark, data_dir)).roll_back(day)


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer: str = "Zunvelmor Estates",
) -> DataFrame:
    """Build all layers, erase a customer's devices and readings, and return a receipt per code."""
    layers = CorrectableLayers(spark, _resolve_job_paths(spark, output_dir))
    return layers.load(*load_readings_and_devices(spark, data_dir)).erase_customer(
        customer
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int = 3,
) -> DataFrame:
    """Append deliveries to bronze in batches, then compact the small files."""
    bronze = IncrementalBronze(
        spark, f"{_resolve_job_paths(spark, output_dir).bronze}/growing"
    )
    for batch_id, batch_df in split_into_date_batches(
        load_readings(spark, data_dir), "received", max_batches
    ).items():
        bronze.append_rows(batch_df, batch_id)
    bronze.table.compact()
    return bronze.table.read().drop("path")


def device_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int = 2,
) -> DataFrame:
    """Upsert catalog exports into a table with one row per device, including inactive devices."""
    known_devices = KnownDevices(
        spark, f"{_resolve_job_paths(spark, output_dir).silver}/known_devices"
    )
    for batch_id, batch_df in split_into_date_batches(
        load_exports(spark, data_dir), "exported", max_batches
    ).items():
        known_devices.apply(batch_df, batch_id)
    return known_devices.read()


def device_catalog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each device's type, area and customer."""
    history = build_catalog_history(load_exports(spark, data_dir))
    return write_and_read_back(
        history, f"{_resolve_job_paths(spark, output_dir).silver}/device_history"
    )


def _resolve_job_paths(spark: SparkSession, output_dir: str | None) -> JobPaths:
    return JobPaths.under(output_dir or generate_output_path(spark, "layers"))
