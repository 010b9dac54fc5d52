"""Storage layouts for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, regexp_count, trunc
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from airstrata.errors import AreaNameTooLongError
from airstrata.functions.clock import utc_date
from airstrata.operators.cleaning import with_code
from airstrata.operators.medallion import AREA_MONTH_COLUMNS
from airstrata.schemas import (
    DEVICE_SCHEMA,
    MEASURE_SCHEMA,
    MEASURES,
    READING_SCHEMA,
    build_schema,
)
from airstrata.storage.layers import DistributionMode, TableLayout

GROUP_SCHEMA = build_schema(area=StringType(), month=IntegerType())
REPORT_SCHEMA = build_schema(
    GROUP_SCHEMA, **{f"avg_{name}": StringType() for name in MEASURES}
)

# The name length limit on common file systems, and the characters that Spark escapes as %XX.
MAX_PARTITION_NAME_BYTES = 255
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

BRONZE_DEVICES_LAYOUT = TableLayout(DEVICE_SCHEMA)
BRONZE_SENSORS_LAYOUT = TableLayout(READING_SCHEMA)
SILVER_LAYOUT = TableLayout(
    build_schema(build_schema(area=StringType()), MEASURE_SCHEMA, month=IntegerType()),
    AREA_MONTH_COLUMNS,
)
GOLD_LAYOUT = TableLayout(
    build_schema(REPORT_SCHEMA, readings=LongType()),
    AREA_MONTH_COLUMNS,
    DistributionMode.BY_FOLDER,
)


def validate_areas(readings: DataFrame, devices: DataFrame) -> None:
    """Raise ``AreaNameTooLongError`` if an area with readings is too long for a partition name.

    ``readings`` is only scanned if the catalog contains an area over the limit.
    """
    escaped_bytes = octet_length("area") + 2 * regexp_count(
        "area", lit(PARTITION_ESCAPE_PATTERN)
    )
    invalid_devices = devices.where(
        escaped_bytes + len("area=") > MAX_PARTITION_NAME_BYTES
    )
    if invalid_devices.isEmpty():
        return
    if device := invalid_devices.join(
        with_code(readings).select("code").distinct(), "code"
    ).first():
        raise AreaNameTooLongError(
            f"The area of {device.code} is too long: {device.area[:40]}..."
        )


def build_period_layout(
    schema: StructType, distribution: DistributionMode = DistributionMode.BY_SIZE
) -> TableLayout:
    """Build a time series layout partitioned by ``period``, so a batch touches few partitions."""
    return TableLayout(
        build_schema(schema, period=DateType()), ("period",), distribution
    )


def with_period(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add a ``period`` column with the first day of the UTC month of ``timestamp_column``."""
    return df.withColumn("period", trunc(utc_date(timestamp_column), "month"))
