"""Sketch- and sample-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from airstrata.reports import estimates
from airstrata.sources.tables import load_readings_and_devices
from tests.comparison import assert_same_rows, run_reference_sql_to_pandas


@pytest.fixture(params=["odd_fleet", "medium_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_device_counts_are_within_five_percent(spark, fleet):
    expected = run_reference_sql_to_pandas(
        fleet,
        """WITH seen AS (SELECT DISTINCT area, utc::DATE AS day, device FROM pairs)
        SELECT today.area, today.day, count(DISTINCT device) AS active
        FROM (SELECT DISTINCT area, day FROM seen) AS today JOIN seen
        ON seen.area IS NOT DISTINCT FROM today.area AND today.day - seen.day BETWEEN 0 AND 29
        GROUP BY ALL""",
    )
    actual = (
        estimates.active_devices(*load_readings_and_devices(spark, fleet))
        .toArrow()
        .to_pandas()
    )
    joined = expected.merge(actual, how="outer", validate="1:1")
    assert (
        abs(joined.active_devices - joined.active)
        <= np.maximum(0.05 * joined.active, 2)
    ).all()


def test_quantile_rank_error_is_within_half_a_percent(spark, fleet):
    expected = run_reference_sql_to_pandas(
        fleet,
        """SELECT type, measure, list(value::DOUBLE) AS all_values
        FROM finite_pairs UNPIVOT (value FOR measure IN (CO2_level, humidity, temperature))
        GROUP BY ALL""",
    )
    actual = (
        estimates.estimate_quantiles_by_type(*load_readings_and_devices(spark, fleet))
        .toArrow()
        .to_pandas()
    )
    assert len(actual) == 5 * len(expected)
    for row in actual.merge(expected, how="outer").itertuples():
        values = row.all_values
        quantile = row.percentile / 100
        assert row.n_values == len(values)
        assert row.estimate in values
        assert (values < row.estimate).sum() <= (quantile + 0.005) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.005) * len(values) - 1
    grouped_estimates = (
        actual.sort_values("percentile")
        .groupby(["type", "measure"], dropna=False)
        .estimate
    )
    assert grouped_estimates.is_monotonic_increasing.all()


def test_sample_is_representative_of_large_groups(spark, medium_fleet):
    expected = run_reference_sql_to_pandas(
        medium_fleet,
        """SELECT area, month, count(*) AS n, avg(CO2_level) AS co2, stddev(CO2_level) AS spread
        FROM finite_pairs GROUP BY ALL HAVING n >= 2000""",
    )
    actual = (
        estimates.compute_sampled_means(*load_readings_and_devices(spark, medium_fleet))
        .toArrow()
        .to_pandas()
    )
    joined = expected.merge(actual, how="left")
    assert len(joined) > 5
    assert (joined.sampled / joined.n).between(0.07, 0.13).all()
    assert (
        abs(joined.mean_CO2_level - joined.co2)
        <= 5 * joined.spread / np.sqrt(0.1 * joined.n)
    ).all()


def test_duplicates_and_repartitioning_do_not_change_sample(spark, odd_fleet):
    readings_df, devices_df = load_readings_and_devices(spark, odd_fleet)
    duplicated_df = readings_df.union(readings_df).repartition(5)
    assert_same_rows(
        *(
            estimates.compute_sampled_means(df, devices_df)
            for df in (readings_df, duplicated_df)
        )
    )
