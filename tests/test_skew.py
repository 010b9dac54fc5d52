"""Tests for skew handling: splitting hot keys balances partitions without changing results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from airstrata.operators.catalog import clean_and_join_catalog
from airstrata.operators.cleaning import (
    distinct_by_device,
    distinct_readings,
    first_arrivals,
    first_arrivals_by_device,
)
from airstrata.operators.components import connected_components
from airstrata.operators.joins import null_safe_join, lookup_join, prefilter_by_bitmap
from airstrata.operators.quantiles import compute_exact_percentiles
from airstrata.operators.slices import with_slice
from airstrata.quality import mirrors
from airstrata.quality.mirrors import find_mirrored_groups
from airstrata.sizing import ROWS_PER_TASK_KEY
from airstrata.sources.tables import load_readings_and_devices
from airstrata.timeseries.intervals import find_outages, compute_time_weighted_co2
from airstrata.timeseries.rolling import compute_trailing_mean
from tests.comparison import assert_same_rows
from tests.odd_fleet import write_tables
from tests.rows import (
    at,
    collect_multiset,
    make_devices_df,
    make_reading,
    make_readings_df,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and a third a null key."""
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(9000).select("id", join_key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [(key, str(key)) for key in [*range(400), None]] + [(0, "again")]
    return spark.createDataFrame(rows, "key long, name string")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(setting, facts, lookup, how):
    setting(ROWS_PER_TASK_KEY, 200)
    salted_df = lookup_join(facts, lookup, ["key"], how)
    assert_same_rows(salted_df, null_safe_join(facts, lookup, ["key"], how))


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_hot_key_across_partitions(setting, facts, lookup):
    setting(ROWS_PER_TASK_KEY, 50)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows_per_partition = collect_multiset(
        lookup_join(facts, lookup, ["key"]).select(spark_partition_id())
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_burst_is_split_into_balanced_time_ordered_slices(spark, setting):
    setting(ROWS_PER_TASK_KEY, 100)
    rows = [make_reading("busy", at(milliseconds=n)) for n in range(3000)] + [
        make_reading("quiet")
    ]
    sliced_pdf = with_slice(make_readings_df(spark, rows)).toPandas()
    assert sliced_pdf.groupby(["device", "slice"]).size().max() <= 101
    hot_device_pdf = sliced_pdf[sliced_pdf.device == "busy"].sort_values("timestamp")
    assert hot_device_pdf["slice"].is_monotonic_increasing


@pytest.fixture(scope="module")
def bursty_fleet(tmp_path_factory) -> str:
    """Write sparse readings plus a burst, duplicates and a stuck timestamp for one hot device."""
    rng = random.Random(11)
    timestamps = [at(minutes=rng.randrange(-9000, 30_000)) for _ in range(300)]
    timestamps += [at(microseconds=n * 37) for n in range(1500)]
    co2_levels = [400.0, 400.0, 400.0, 400.0, 1200.5, 1900.0, 3e9, -7e22, 1e-9]
    rows = [
        make_reading("busy", timestamp, rng.choice(co2_levels))
        for timestamp in timestamps
    ]
    rows += [make_reading("busy", at(hours=5), 1500.0)] * 1500
    rows += [make_reading("busy", at(hours=24), float(co2)) for co2 in range(1500)]
    rows += [make_reading("quiet", at(hours=n * n), 1100.0) for n in range(9)]
    tables = {"sensor_readings": rows, "devices": [("busy", "wall", "Home", "Acme")]}
    return write_tables(tmp_path_factory.mktemp("bursty-fleet"), tables)


@pytest.mark.usefixtures("as_if_huge")
def test_large_catalog_join_distributes_hot_device_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    codes = ["busy" if n % 3 == 0 else f"d{n % 400}" for n in range(9000)]
    readings_df = make_readings_df(
        spark, [make_reading(code, at(seconds=n)) for n, code in enumerate(codes)]
    )
    joined_df = clean_and_join_catalog(
        readings_df, make_devices_df(spark, *((code, "Home") for code in set(codes)))
    )
    rows_per_partition = collect_multiset(joined_df.select(spark_partition_id()))
    assert rows_per_partition.total() == 9000
    assert max(rows_per_partition.values()) < 9000 / 4


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "by_device, plain",
    [
        (distinct_by_device, distinct_readings),
        (first_arrivals_by_device, first_arrivals),
    ],
)
def test_deduplication_splits_only_hot_devices_across_partitions(
    spark, setting, bursty_fleet, by_device, plain
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    readings_df, _ = load_readings_and_devices(spark, bursty_fleet)
    deduplicated_df = by_device(readings_df)
    assert_same_rows(deduplicated_df, plain(readings_df))
    partitions_per_device = Counter(
        device
        for device, _ in collect_multiset(
            deduplicated_df.select("device", spark_partition_id())
        )
    )
    assert partitions_per_device["quiet"] == 1 and partitions_per_device["busy"] > 4


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(facts, lookup):
    filtered_rows = collect_multiset(prefilter_by_bitmap(facts, lookup, "key"))
    matching_rows = collect_multiset(
        null_safe_join(facts, lookup, ["key"], "left_semi")
    )
    assert matching_rows <= filtered_rows
    assert (filtered_rows - matching_rows).total() < 20


def test_percentiles_are_exact_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(1)
    wide_range_values = rng.normal(size=200) * 10.0 ** rng.integers(-44, 38, 200)
    values = np.unique(np.float32([*wide_range_values, *rng.normal(800, 1, 200), 0]))
    weights = rng.integers(1, 5, len(values))
    rows = [(None, float(v), int(w)) for v, w in zip(values, weights, strict=True)]
    value_counts_df = spark.createDataFrame(
        rows, "group string, value float, weight long"
    )
    percentiles = (0, 7, 25, 50, 83, 100)
    _, n_values, *actual = compute_exact_percentiles(
        value_counts_df, ["group"], percentiles
    ).first()
    assert n_values == weights.sum()
    expected = np.percentile(np.repeat(values.astype(float), weights), percentiles)
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_long_randomly_ordered_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [*zip(chain, chain[1:], strict=False), (200, 201), (201, 200), (300, 300)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_multiset(components_df) == Counter(
        [*((node, 0) for node in chain), (200, 200), (201, 200)]
    )


def count_groups_brute_force(values_by_device: dict[str, set[int]]) -> Counter:
    groups = {device: {device} for device in values_by_device}
    for device_a, device_b in combinations(values_by_device, 2):
        if len(values_by_device[device_a] & values_by_device[device_b]) >= 3:
            merged_group = groups[device_a] | groups[device_b]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return Counter(
        (device, min(group), len(group))
        for device, group in groups.items()
        if len(group) > 1
    )


def test_mirrored_groups_match_brute_force_when_many_devices_share_values(spark):
    rng = random.Random(5)
    values_by_device = {f"random-{n}": set(rng.sample(range(25), 4)) for n in range(40)}
    values_by_device |= {
        f"crowd-{n}": {100, 101, 200 + n // 2 if n < 6 else 300 + n} for n in range(200)
    }
    values_by_device |= {f"clone-{n}": {600, 601, 602, 603} for n in range(200)}
    rows = [
        make_reading(device, at(minutes=value))
        for device, values in values_by_device.items()
        for value in values
    ]
    assert collect_multiset(
        find_mirrored_groups(make_readings_df(spark, rows))
    ) == count_groups_brute_force(values_by_device)


def test_candidate_pairs_scale_at_most_linearly_with_disconnected_group_size(
    spark, monkeypatch
):
    """Use four groups of devices with identical readings, where each pair of groups shares one."""
    original_overlaps = mirrors._overlaps
    pair_counts = Counter()
    for group_size in (300, 3000):

        def overlaps_spy(candidates_df, shared_df, group_size=group_size):
            pair_counts[group_size] += candidates_df.count()
            return original_overlaps(candidates_df, shared_df)

        monkeypatch.setattr(mirrors, "_overlaps", overlaps_spy)
        rows = [
            make_reading(f"{group}-{n:04}", at(minutes=value))
            for value, group_pair in enumerate(combinations("abcd", 2))
            for group in group_pair
            for n in range(group_size)
        ]
        actual = collect_multiset(
            find_mirrored_groups(make_readings_df(spark, rows)),
            "group_device",
            "group_size",
        )
        assert actual == {(f"{group}-0000", group_size): group_size for group in "abcd"}
        assert pair_counts[group_size] < 5 * group_size
