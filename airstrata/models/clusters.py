"""Grouping devices by the air they typically measure, with k-means.

MLlib's k-means draws its start per partition, so its grouping changes with the size of the
cluster, and it may leave clusters empty. Here the draws come from the devices' codes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airstrata.operators.cleaning import distinct_by_device, with_finite_measures
from airstrata.schemas import MEASURES
from airstrata.storage.workspace import materialize

Centroid = Sequence[float]

MEAN_COLUMNS = tuple(f"mean_{measure}" for measure in MEASURES)
FEATURE_COLUMNS = tuple(f"axis_{measure}" for measure in MEASURES)


def cluster_device_profiles(
    readings: DataFrame, clusters: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Each device's three finite means and its ``cluster`` among the standardised means.

    Lloyd's steps go on until at most ``tolerance`` of the devices are nearer to another cluster's
    average than to their own. All clusters are used if there are as many distinct profiles.
    """
    profiles = _standardise(materialize(_compute_device_means(readings), "profiles"))
    centres = _seed_centroids(profiles, [], clusters)
    averages, _ = _run_lloyd_step(profiles, centres, centres)
    while True:
        proposal = _seed_centroids(profiles, averages, len(centres))
        next_averages, moved = _run_lloyd_step(profiles, proposal, centres)
        if len(averages) == len(centres) and moved <= tolerance:
            return profiles.select(
                "device", *MEAN_COLUMNS, _nearest_centroid(centres).alias("cluster")
            )
        centres, averages = proposal, next_averages


def _compute_device_means(readings: DataFrame) -> DataFrame:
    return (
        with_finite_measures(distinct_by_device(readings))
        .groupBy("device")
        .agg(
            *(
                avg(measure).alias(mean)
                for measure, mean in zip(MEASURES, MEAN_COLUMNS, strict=True)
            )
        )
        .dropna()
    )


def _standardise(means: DataFrame) -> DataFrame:
    def summary(mean: str) -> Column:
        return struct(avg(mean), when(F.min(mean) < F.max(mean), stddev_pop(mean)))

    scales = means.agg(*map(summary, MEAN_COLUMNS)).first()
    return means.withColumns(
        {
            axis: (col(mean) - centre) / spread if spread else lit(0.0)
            for axis, mean, (centre, spread) in zip(
                FEATURE_COLUMNS, MEAN_COLUMNS, scales, strict=True
            )
        }
    )


def _squared_distances(centres: Sequence[Centroid]) -> Column:
    """The squared distance to each centre."""

    def distance(centre: Column) -> Column:
        gaps = [col(axis) - centre[i] for i, axis in enumerate(FEATURE_COLUMNS)]
        return sum(gap * gap for gap in gaps)

    table = lit([list(centre) for centre in centres]).cast("array<array<double>>")
    return transform(table, distance)


def _nearest_centroid(centres: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _seed_centroids(
    profiles: DataFrame, centres: Sequence[Centroid], wanted: int
) -> list[Centroid]:
    """Add centres as k-means++ does: a profile's chance is its squared distance from the others."""
    centres = list(centres)
    while len(centres) < wanted:
        weight = array_min(_squared_distances(centres)) if centres else lit(1.0)
        uniform = (pmod(xxhash64("device", lit(len(centres))), lit(2**52)) + 1) / 2**52
        # Of exponential waiting times with these rates, each is the shortest with just that chance.
        waiting = try_divide(-log(uniform), weight)
        drawn = (
            profiles.where(weight > 0)
            .orderBy(waiting, "device")
            .select(*FEATURE_COLUMNS)
            .first()
        )
        if drawn is None:
            break
        centres.append(drawn)
    return centres


def _run_lloyd_step(
    profiles: DataFrame, centres: Sequence[Centroid], earlier: Sequence[Centroid]
) -> tuple[list[Centroid], float]:
    """Return the averages of the non-empty clusters, and the share that moved since ``earlier``."""
    found = (
        profiles.withColumns(
            {
                "cluster": _nearest_centroid(centres),
                "before": _nearest_centroid(earlier),
            }
        )
        .groupBy("cluster")
        .agg(
            array(*map(avg, FEATURE_COLUMNS)).alias("average"),
            count("*").alias("size"),
            count_if(col("cluster") != col("before")).alias("moved"),
        )
        .collect()
    )
    moved = sum(row.moved for row in found) / max(sum(row.size for row in found), 1)
    return [row.average for row in sorted(found)], moved
