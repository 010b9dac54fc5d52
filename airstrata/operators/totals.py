"""Means stored as sums and counts, which are additive across devices, batches and catalog copies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide
from pyspark.sql.types import DoubleType, LongType

from airstrata.functions.measures import format_report_number
from airstrata.schemas import MEASURES, build_schema

TOTALS_SCHEMA = build_schema(
    readings=LongType(),
    **{f"n_{measure}": LongType() for measure in MEASURES},
    **{f"sum_{measure}": DoubleType() for measure in MEASURES},
)
TOTALS_COLUMNS = tuple(TOTALS_SCHEMA.names)


def totals_aggs() -> list[Column]:
    """Return aggregate expressions for the row count and each measure's count and sum."""
    return [
        count("*").alias("readings"),
        *(count(measure).alias(f"n_{measure}") for measure in MEASURES),
        *(F.sum(measure).alias(f"sum_{measure}") for measure in MEASURES),
    ]


def weighted_totals_aggs() -> list[Column]:
    """Return aggregate expressions for totals, weighting each reading by its catalog ``copies``."""
    copies = col("copies")
    non_null_flags = {name: col(name).isNotNull().cast("long") for name in MEASURES}
    return [
        F.sum(copies).alias("readings"),
        *(F.sum(non_null_flags[name] * copies).alias(f"n_{name}") for name in MEASURES),
        *(
            F.sum(col(name).cast("double") * copies).alias(f"sum_{name}")
            for name in MEASURES
        ),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def scale_totals_by_copies(df: DataFrame) -> DataFrame:
    """Multiply each row's totals by its catalog ``copies``, then drop that column."""
    return df.withColumns(
        {name: col(name) * col("copies") for name in TOTALS_COLUMNS}
    ).drop("copies")


def mean_from_totals(measure: str) -> Column:
    """Compute a measure's mean from its totals: null if it has no values, NaN if any was NaN."""
    return try_divide(f"sum_{measure}", f"n_{measure}")


def mean_columns() -> list[Column]:
    """Return the three numeric ``mean_`` columns."""
    return [mean_from_totals(measure).alias(f"mean_{measure}") for measure in MEASURES]


def formatted_mean_columns() -> list[Column]:
    """Return the three gold ``avg_`` columns, formatted as strings."""
    return [
        format_report_number(mean_from_totals(measure)).alias(f"avg_{measure}")
        for measure in MEASURES
    ]
