"""Gold variants that account for catalog changes or use only complete readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, try_divide, when

from airstrata.functions.clock import latest_date_on_or_before, utc_date
from airstrata.operators.catalog import (
    count_catalog_copies,
    compare_catalog_counts,
    nullify_empty_area,
)
from airstrata.operators.cleaning import clean_by_device, distinct_readings, is_complete
from airstrata.operators.joins import null_safe_join
from airstrata.operators.medallion import (
    AREA_MONTH_COLUMNS,
    build_gold_from_bronze,
    totals_to_gold,
)
from airstrata.operators.totals import (
    merge_totals_aggs,
    scale_totals_by_copies,
    totals_aggs,
)
from airstrata.plans.batches import collect_distinct_dates
from airstrata.schemas import MEASURES
from airstrata.storage.layers import write_and_read_back


def build_gold_as_of(readings: DataFrame, exports: DataFrame) -> DataFrame:
    """Build gold, joining each reading to the latest catalog export on or before its UTC date."""
    effective_export_date = latest_date_on_or_before(
        col("day"), collect_distinct_dates(exports, "exported")
    )
    daily_totals = (
        clean_by_device(readings)
        .groupBy("code", utc_date("timestamp").alias("day"), "month")
        .agg(*totals_aggs())
        .withColumn("exported", effective_export_date)
    )
    catalog_counts = count_catalog_copies(
        nullify_empty_area(exports), "exported", "area"
    )
    # With a regular join, Spark would look up the export of every reading just to filter out nulls.
    area_totals = scale_totals_by_copies(
        null_safe_join(daily_totals, catalog_counts, ["code", "exported"])
    )
    return totals_to_gold(
        area_totals.groupBy(*AREA_MONTH_COLUMNS).agg(*merge_totals_aggs())
    )


def compare_restated_groups(
    readings: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compare gold under the ``old`` and ``new`` catalogs for the groups whose devices changed."""

    def weighted_sum(side: str, column: str) -> Column:
        # Skip devices missing from this catalog, because zero times NaN would still be NaN.
        return F.sum(when(col(side) > 0, col(column) * col(side)))

    return (
        clean_by_device(readings)
        .groupBy("code", "month")
        .agg(*totals_aggs())
        .join(compare_catalog_counts(old, new), "code")
        .groupBy(*AREA_MONTH_COLUMNS)
        .agg(
            bool_or(col("old") != col("new")).alias("changed"),
            F.sum(col("readings") * col("old")).alias("old_readings"),
            F.sum(col("readings") * col("new")).alias("new_readings"),
            *(
                try_divide(
                    weighted_sum(side, f"sum_{m}"), weighted_sum(side, f"n_{m}")
                ).alias(f"{side}_{m}")
                for m in MEASURES
                for side in ("old", "new")
            ),
        )
        .where("changed")
        .drop("changed")
    )


def build_gold_from_complete_readings(
    readings: DataFrame, devices: DataFrame, incomplete_path: str
) -> DataFrame:
    """Build gold from complete readings and quarantine the rest at ``incomplete_path``."""
    write_and_read_back(
        distinct_readings(readings.where(~is_complete())), incomplete_path
    )
    return build_gold_from_bronze(readings.where(is_complete()), devices)
