"""Detection of devices that report identical readings and are therefore double-counted in gold.

A value is a reading's timestamp and measures. Comparing all pairs of devices that share a value is
quadratic for frequent values. Three optimizations reduce that cost without missing any link.

- Only values that still span multiple groups matter, and devices with identical sets of those
  values are interchangeable. Each iteration first collapses such devices to one representative.
- Prefix filtering skips each device's few most frequent values, which alone cannot form a link.
- Devices sharing a value are compared only with a few pivots, and only while in different groups.

The remaining cost is quadratic only in unlinked devices with different sets of frequent values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from airstrata.operators.cleaning import is_complete
from airstrata.operators.components import connected_components
from airstrata.operators.joins import lookup_join, prefilter_by_bitmap
from airstrata.schemas import MEASURES, READING_FIELDS
from airstrata.storage.workspace import materialize

MATCH_COLUMNS = ("timestamp", *MEASURES)

# The number of pivots per unresolved value is multiplied by this factor after each iteration.
PIVOT_GROWTH_FACTOR = 4

# Collapse identical devices only if some value occurs more often than this. Otherwise there are
# too few candidate pairs for it to save work.
CROWD = 32


def find_mirrored_groups(readings: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find connected components of devices that share at least ``min_shared`` complete readings.

    Return each linked ``device`` with its group's minimum device code and the group's size.
    """
    shared = materialize(_find_shared_values(readings), "shared-values")
    unresolved = _apply_prefix_filter(shared, min_shared)
    groups = shared.select("device", col("device").alias("root")).limit(0)
    value_sets = _fingerprint_value_sets(shared)
    pivots_per_value = 1
    while not (
        unresolved := _filter_cross_group_values(
            _update_group_roots(unresolved, groups)
        )
    ).isEmpty():
        if not shared.where(col("deliveries") > CROWD).isEmpty():
            cross_group_values = _filter_cross_group_values(
                _update_group_roots(shared, groups)
            ).drop("root")
            shared = materialize(cross_group_values, "spanning-values")
            value_sets = materialize(_fingerprint_value_sets(shared), "value-sets")
            identical_devices = materialize(
                _find_identical_devices(
                    shared, value_sets.where(col("size") >= min_shared)
                ),
                "twins",
            )
            below_threshold = value_sets.where(col("size") < min_shared)
            pruned_devices = identical_devices.select("device").union(
                below_threshold.select("device")
            )
            shared = lookup_join(shared, pruned_devices, ["device"], "left_anti")
            unresolved = lookup_join(
                unresolved, pruned_devices, ["device"], "left_anti"
            )
            groups = groups.union(identical_devices)

        pivots = _select_pivots(unresolved, pivots_per_value)
        candidates = lookup_join(unresolved, pivots, MATCH_COLUMNS).where(
            "root != pivot_root"
        )
        overlaps = _overlaps(_build_candidate_pairs(candidates, value_sets), shared)
        edges = overlaps.where(col("count") >= min_shared).drop("count")
        groups = connected_components(edges.union(groups)).withColumnRenamed(
            "node", "device"
        )
        unresolved = _exclude_pivots(unresolved, pivots)
        pivots_per_value *= PIVOT_GROWTH_FACTOR

    group_sizes = groups.groupBy("root").agg(count("*").alias("group_size"))
    return lookup_join(groups, group_sizes, ["root"]).select(
        "device", col("root").alias("group_device"), "group_size"
    )


def _find_shared_values(readings: DataFrame) -> DataFrame:
    """Return the distinct complete readings whose value was reported by multiple devices.

    ``deliveries`` is the value's row count before deduplication.
    """
    complete_readings = readings.where(is_complete()).select(*READING_FIELDS)
    # Compare 64-bit hashes of the codes to avoid a sort-based aggregation over all readings.
    device_hash = xxhash64("device")
    value_counts = materialize(
        complete_readings.groupBy(*MATCH_COLUMNS)
        .agg(
            when(F.min(device_hash) < F.max(device_hash), count("*")).alias(
                "deliveries"
            )
        )
        .dropna(),
        "values",
    )
    return lookup_join(
        prefilter_by_bitmap(complete_readings, value_counts, *MATCH_COLUMNS).distinct(),
        value_counts,
        MATCH_COLUMNS,
    )


def _apply_prefix_filter(shared: DataFrame, min_shared: int) -> DataFrame:
    """Drop each device's ``min_shared - 1`` most frequent values.

    The rarest value shared by two linked devices is always retained for both.
    """
    frequency_window = Window.partitionBy("device").orderBy(
        desc("deliveries"), *MATCH_COLUMNS
    )
    # Spark also applies this limit before the shuffle, so no task receives all of a device's rows.
    most_frequent = shared.withColumn(
        "place", row_number().over(frequency_window)
    ).where(col("place") < min_shared)
    return shared.join(most_frequent, list(READING_FIELDS), "left_anti").drop(
        "deliveries"
    )


def _filter_cross_group_values(device_values: DataFrame) -> DataFrame:
    """Keep the values whose devices are not yet known to be in the same group."""
    device_values = materialize(device_values, "senders")
    span_flags = device_values.groupBy(*MATCH_COLUMNS).agg(
        (F.min("root") != F.max("root")).alias("spans")
    )
    return lookup_join(
        device_values,
        span_flags.where("spans").drop("spans"),
        MATCH_COLUMNS,
        "left_semi",
    )


def _select_pivots(device_values: DataFrame, pivots_per_value: int) -> DataFrame:
    bucket = pmod(xxhash64("device"), lit(pivots_per_value))
    pivot = struct(col("device").alias("pivot"), col("root").alias("pivot_root"))
    bucket_pivots = device_values.groupBy(*MATCH_COLUMNS, bucket).agg(
        F.min(pivot).alias("chosen")
    )
    return bucket_pivots.select(*MATCH_COLUMNS, "chosen.*")


def _fingerprint_value_sets(shared: DataFrame) -> DataFrame:
    """Return the ``size`` and order-independent ``fingerprint`` of each device's value set."""
    fingerprint = bit_xor(xxhash64(*MATCH_COLUMNS)).alias("fingerprint")
    return shared.groupBy("device").agg(count("*").alias("size"), fingerprint)


def _find_identical_devices(shared: DataFrame, value_sets: DataFrame) -> DataFrame:
    """Map each device to the minimum ``partner`` code verified to have an identical value set."""
    representatives = value_sets.groupBy("size", "fingerprint").agg(
        F.min("device").alias("partner")
    )
    candidates = lookup_join(
        value_sets, representatives, ["size", "fingerprint"]
    ).where("device != partner")
    overlaps = _overlaps(candidates.select("device", "partner", "size"), shared)
    return overlaps.where("count = size").select("device", "partner")


def _build_candidate_pairs(candidates: DataFrame, value_sets: DataFrame) -> DataFrame:
    """Return distinct pairs, with the member that has fewer values as ``device``."""
    sizes = value_sets.select("device", "size")
    pairs_with_sizes = lookup_join(
        candidates.select("device", "pivot").distinct(), sizes, ["device"]
    )
    pairs_with_sizes = lookup_join(
        pairs_with_sizes, sizes.toDF("pivot", "pivot_size"), ["pivot"]
    )
    members = (
        struct("size", "device"),
        struct(col("pivot_size").alias("size"), col("pivot").alias("device")),
    )
    return pairs_with_sizes.select(
        least(*members).device.alias("device"),
        greatest(*members).device.alias("partner"),
    ).distinct()


def _overlaps(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Add the exact ``count`` of shared values per pair, probing with the values of ``device``."""
    probes = lookup_join(
        shared.drop("deliveries"), materialize(pairs, "pairs"), ["device"]
    )
    partner_values = shared.withColumnRenamed("device", "partner")
    return (
        probes.join(partner_values, ["partner", *MATCH_COLUMNS], "left_semi")
        .groupBy(*pairs.columns)
        .count()
    )


def _exclude_pivots(device_values: DataFrame, pivots: DataFrame) -> DataFrame:
    """Drop the pivot rows, which have been compared with every device that shares their value."""
    processed = pivots.withColumnRenamed("pivot", "device")
    return device_values.join(processed, list(READING_FIELDS), "left_anti")


def _update_group_roots(device_values: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lookup_join(device_values.drop("root"), groups, ["device"], "left")
    return joined.withColumn("root", coalesce("root", "device"))
