"""Split a table into batches of whole days so its history can be loaded incrementally."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in ``column``. Collects at most one row per day."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def split_into_date_batches(
    df: DataFrame, column: str, max_batches: int
) -> dict[str, DataFrame]:
    """Split ``df`` into at most ``max_batches`` batches, oldest first, keyed by date range."""
    dates = collect_distinct_dates(df, column)
    dates_per_batch = max(math.ceil(len(dates) / max_batches), 1)
    chunks = [
        dates[start : start + dates_per_batch]
        for start in range(0, len(dates), dates_per_batch)
    ]
    return {
        f"{chunk[0]}..{chunk[-1]}": df.where(col(column).between(chunk[0], chunk[-1]))
        for chunk in chunks
    }


def split_latest_delivery(
    readings: DataFrame,
) -> tuple[date | None, DataFrame, DataFrame]:
    """Return the latest delivery date, the rows received before it, and the rows received on it."""
    latest_date = readings.agg(F.max("received")).first()[0]
    received = col("received")
    return (
        latest_date,
        readings.where(received < lit(latest_date)),
        readings.where(received == lit(latest_date)),
    )
