"""Deletes across all layers: rolling back a bad delivery or erasing a customer's data."""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    month,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from airstrata.config import JobPaths
from airstrata.functions.clock import is_in_months
from airstrata.operators.catalog import count_catalog_copies, drop_null_codes
from airstrata.operators.cleaning import with_code, with_month
from airstrata.operators.joins import null_safe_join, lookup_join, prefilter_by_bitmap
from airstrata.operators.medallion import bronze_to_silver, get_distinct_area_months
from airstrata.plans.full_load import Lakehouse
from airstrata.plans.layouts import (
    BRONZE_DEVICES_LAYOUT,
    GROUP_SCHEMA,
    build_period_layout,
    with_period,
)
from airstrata.schemas import DELIVERY_SCHEMA, READING_FIELDS, build_schema
from airstrata.storage.layers import DistributionMode, Layer, TableLayout
from airstrata.storage.workspace import materialize

# No shuffle on write: periods are few, and rows retained by a delete are already read by period.
DATED_BRONZE_LAYOUT = build_period_layout(DELIVERY_SCHEMA, DistributionMode.NOT_AT_ALL)


class CorrectableLayers(Lakehouse):
    """Unversioned layers whose bronze table records each row's received date.

    A delete rewrites only the affected partitions. It first writes its audit log and stages the
    rows to retain in those partitions. If it is interrupted after that, the next delete resumes it.
    """

    def __init__(self, spark: SparkSession, paths: JobPaths):
        super().__init__(spark, paths)
        self.bronze_sensors = Layer(
            spark, f"{paths.bronze}/sensors", DATED_BRONZE_LAYOUT
        )
        self._root = f"{paths.bronze}/withdrawals"
        self._groups = Layer(
            spark, f"{self._root}/open/groups", TableLayout(GROUP_SCHEMA)
        )
        self._periods = Layer(
            spark,
            f"{self._root}/open/periods",
            TableLayout(build_schema(period=DateType())),
        )
        self._kept_rows = Layer(
            spark, f"{self._root}/open/rows", TableLayout(DATED_BRONZE_LAYOUT.schema)
        )
        self._kept_devices = Layer(
            spark, f"{self._root}/open/devices", BRONZE_DEVICES_LAYOUT
        )

    def load(self, deliveries: DataFrame, devices: DataFrame) -> "CorrectableLayers":
        """Overwrite all layers from deliveries that include a ``received`` date."""
        self.build(with_period(deliveries, "timestamp"), devices)
        return self

    def roll_back(self, received_date: date) -> DataFrame:
        """Delete the delivery of ``received_date`` and return an audit row per distinct reading.

        A reading that was also received on another date remains in silver and gold.
        """
        self._finish()
        bronze = self.bronze_sensors.read()
        devices = self.bronze_devices.read()
        is_target_date = col("received").eqNullSafe(lit(received_date))
        partition_rows = _filter_to_affected_partitions(
            bronze, bronze.where(is_target_date)
        )
        readings = (
            prefilter_by_bitmap(
                partition_rows, bronze.where(is_target_date), "device", "timestamp"
            )
            .groupBy(*READING_FIELDS)
            .agg(
                count_if(is_target_date).alias("bronze_deleted"),
                count_if(~is_target_date).alias("bronze_left"),
            )
            .where(col("bronze_deleted") > 0)
        )
        catalog_counts = count_catalog_copies(devices).withColumnRenamed(
            "code", "device"
        )
        silver_deleted = zeroifnull(when(col("bronze_left") == 0, col("copies")))
        audit_log = lookup_join(
            readings, catalog_counts, ["device"], "left"
        ).withColumn("silver_deleted", silver_deleted)
        audit_log = self._receipt(f"delivery-{received_date}", audit_log.drop("copies"))
        groups = get_distinct_area_months(
            with_code(with_month(audit_log.where("silver_deleted > 0"))), devices
        )
        self._withdraw(
            partition_rows, partition_rows.where(~is_target_date), devices, groups
        )
        return audit_log

    def erase_customer(self, customer: str) -> DataFrame:
        """Delete a customer's catalog rows and device readings, and return an audit row per code.

        A code that also appears in a remaining catalog row is ``shared`` and keeps its readings.
        """
        self._finish()
        bronze = self.bronze_sensors.read()
        devices = self.bronze_devices.read()
        is_target_customer = col("customer").eqNullSafe(customer)
        is_shared = col("code").isNotNull() & bool_or(~is_target_customer)
        codes = devices.groupBy("code").agg(
            is_shared.alias("shared"),
            count_if(is_target_customer).alias("catalog_deleted"),
        )
        codes = materialize(codes.where(col("catalog_deleted") > 0), "erased-codes")
        readings = with_code(
            _filter_by_device_codes(codes, bronze).groupBy(*READING_FIELDS).count()
        )
        counts_by_code = readings.groupBy("code").agg(
            F.sum("count").alias("rows"), count("*").alias("readings")
        )
        audit_log = null_safe_join(codes, counts_by_code, ["code"], "left").select(
            *codes.columns,
            zeroifnull(when(~col("shared"), col("rows"))).alias("bronze_deleted"),
            zeroifnull(col("catalog_deleted") * col("readings")).alias(
                "silver_deleted"
            ),
        )
        audit_log = self._receipt(
            f"customer-{sha256(customer.encode()).hexdigest()}", audit_log
        )
        exclusive_codes = codes.where(~col("shared"))
        partition_rows = _filter_to_affected_partitions(
            bronze, _filter_by_device_codes(exclusive_codes, bronze)
        )
        groups = get_distinct_area_months(
            with_month(readings), devices.where(is_target_customer)
        )
        self._withdraw(
            partition_rows,
            _filter_by_device_codes(exclusive_codes, partition_rows, "left_anti"),
            devices.where(~is_target_customer),
            groups,
        )
        return audit_log

    def _receipt(self, name: str, df: DataFrame) -> DataFrame:
        """Write the audit log, unless an earlier attempt wrote it before the rows were deleted."""
        audit_layer = Layer(self.spark, f"{self._root}/{name}", TableLayout(df.schema))
        audit_layer.ensure(lambda: df, self.bronze_sensors.built_from())
        return audit_layer.read()

    def _withdraw(
        self,
        partition_rows: DataFrame,
        retained_rows: DataFrame,
        devices: DataFrame,
        groups: DataFrame,
    ) -> None:
        """Reduce the partitions to ``retained_rows``. Staging ``groups`` marks the delete pending."""
        self._periods.write(partition_rows.select("period").distinct())
        self._kept_rows.write(retained_rows)
        self._kept_devices.write(devices)
        self._groups.write(groups, self.bronze_sensors.built_from())
        self._finish()

    def _finish(self) -> None:
        """Apply the pending delete, if any. Each step is idempotent."""
        staged_source = self._groups.built_from()
        if not staged_source or staged_source != self.bronze_sensors.built_from():
            return
        retained_rows = self._kept_rows.read()
        groups = self._groups.read()
        self.bronze_sensors.replace_partitions(retained_rows)
        # Without distinct(), subtract would shuffle all of a period's retained rows to one task.
        empty_periods = self._periods.read().subtract(
            retained_rows.select("period").distinct()
        )
        self.bronze_sensors.empty_partitions(empty_periods)
        devices = self.bronze_devices.write(self._kept_devices.read()).read()

        def read_bronze_months(months: list[int | None]) -> DataFrame:
            bronze = self.bronze_sensors.read()
            return bronze.where(is_in_months(month("period"), months)).drop("period")

        months = self.replace_groups(
            groups, lambda months: bronze_to_silver(read_bronze_months(months), devices)
        )
        remaining_groups = get_distinct_area_months(
            with_code(with_month(read_bronze_months(months))), devices
        )
        self.empty_groups(groups.subtract(remaining_groups))
        for staging_layer in (self._groups, self._kept_rows, self._kept_devices):
            staging_layer.write(staging_layer.layout.empty(self.spark))


def _filter_by_device_codes(
    codes: DataFrame, df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    device_keys = drop_null_codes(codes).select(col("code").alias("device"))
    return lookup_join(df, device_keys, ["device"], how)


def _filter_to_affected_partitions(
    bronze: DataFrame, target_rows: DataFrame
) -> DataFrame:
    """Return all bronze rows in the partitions that contain ``target_rows``."""
    periods = [
        period or "" for (period,) in DATED_BRONZE_LAYOUT.partitions_of(target_rows)
    ]
    return bronze.where(coalesce(col("period").cast("string"), lit("")).isin(periods))
