"""Tests for fault diagnosis and room states, using simulated rooms with known ground truth."""

from collections.abc import Callable, Iterator

import numpy as np
import pytest

from airstrata.models.baselines import baseline_changes
from airstrata.models.faults import diagnose
from airstrata.models.occupancy import room_states
from airstrata.sources.tables import load_readings_and_devices
from tests.comparison import run_reference_sql_to_pandas
from tests.rows import at, day, make_devices_df, make_reading, make_readings_df

DAYS, TURN = 20, 10 * 24

# For each simulated sensor, a function mapping (hour, true CO2) to field overrides for its reading.
FAULTS: dict[str, Callable[[int, float], dict]] = {
    "stepped": lambda hour, co2: {"co2": co2 + 400 * (hour >= TURN)},
    "drifting": lambda hour, co2: {"co2": co2 + 0.6 * hour},
    "moved": lambda hour, co2: (
        {"co2": co2 + 300, "temperature": 28.0} if hour >= TURN else {}
    ),
    "frozen": lambda hour, co2: {"co2": 444.0} if 100 <= hour < 200 else {},
    "spiky": lambda hour, co2: {"co2": co2 + 2500} if hour % 25 == 0 else {},
    "erring": lambda hour, co2: {"co2": 9999.0} if hour % 10 == 0 else {},
    "dry": lambda hour, co2: {"humidity": None},
    "behind": lambda hour, co2: {"received": at(hours=hour, days=365).date()},
}

# Simulated room parameters: hourly state schedule, air change rate when closed, and optionally the
# reporting interval (in ten-minute steps) and a constant CO2 source.
NOON_VENTILATION_SCHEDULE = dict.fromkeys([9, 10, 11, 13, 14, 15, 16], "occupied") | {
    12: "airing"
}
CONTINUOUS_OCCUPANCY_SCHEDULE = dict.fromkeys(range(8, 16), "occupied")
ROOMS = {
    "tight": (NOON_VENTILATION_SCHEDULE, 0.2),
    "usual": (NOON_VENTILATION_SCHEDULE, 0.4),
    "draughty": (NOON_VENTILATION_SCHEDULE, 1.0),
    "every two hours": (CONTINUOUS_OCCUPANCY_SCHEDULE, 0.5, 12),
    "pilot flame": (CONTINUOUS_OCCUPANCY_SCHEDULE, 0.4, 1, 300),
}


def simulate_office_readings(
    device: str, seed: int, fault_fn=lambda hour, co2: {}
) -> Iterator[tuple]:
    rng = np.random.default_rng(seed)
    for hour in range(DAYS * 24):
        co2 = 450 + 500 * np.exp(-(((hour % 24 - 13) / 3) ** 2)) + rng.normal(0, 10)
        yield make_reading(
            device, **{"time": at(hours=hour), "co2": co2} | fault_fn(hour, co2)
        )


@pytest.fixture(scope="module")
def simulated(spark):
    """Simulate one area with faulty and healthy sensors, and another with a real CO2 shift."""
    rooms = {(name, "Office"): fault_fn for name, fault_fn in FAULTS.items()}
    rooms |= {(f"healthy-{n}", "Office"): lambda hour, co2: {} for n in range(6)}
    rooms |= {(f"sealed-{n}", "School"): FAULTS["stepped"] for n in range(6)}
    rows = [
        row
        for seed, ((device, _), fault_fn) in enumerate(rooms.items())
        for row in simulate_office_readings(device, seed, fault_fn)
    ]
    return make_readings_df(spark, rows), make_devices_df(spark, *rooms)


def test_detects_baseline_changes_and_their_causes(simulated):
    actual = {row.device: row for row in baseline_changes(*simulated).collect()}
    assert {device: (row.shape, row.cause) for device, row in actual.items()} == {
        "stepped": ("step", "sensor"),
        "drifting": ("drift", "sensor"),
        "moved": ("step", "room"),
    } | {f"sealed-{n}": ("step", "area") for n in range(6)}
    assert (actual["stepped"].since, actual["stepped"].change) == (
        day(10),
        pytest.approx(400, 0.05),
    )
    assert actual["drifting"].change == pytest.approx(0.6 * 24 * (DAYS - 1), rel=0.1)


def test_shift_across_long_gap_is_classified_as_step(spark):
    def inject_gap_and_shift(hour: int, co2: float) -> dict:
        after_gap = hour >= TURN
        return {
            "co2": co2 + 400 * after_gap + hour / 8,
            "time": at(hours=hour, days=200 * after_gap),
        }

    readings_df = make_readings_df(
        spark, simulate_office_readings("resumed", 0, inject_gap_and_shift)
    )
    assert baseline_changes(readings_df, make_devices_df(spark)).first().shape == "step"


def test_faulty_sensors_are_diagnosed_and_ranked_above_healthy_ones(simulated):
    actual = {row.device: row for row in diagnose(*simulated).collect()}
    faulty = {
        "stepped": "miscalibrated",
        "drifting": "miscalibrated",
        "frozen": "stuck",
        "spiky": "spikes",
        "erring": "error_codes",
        "dry": "dead_channel",
        "behind": "wrong_clock",
    }
    healthy = {f"healthy-{n}": "healthy" for n in range(6)} | {"moved": "air_changed"}
    healthy |= {f"sealed-{n}": "air_changed" for n in range(6)}
    assert {device: row.diagnosis for device, row in actual.items()} == faulty | healthy
    assert {actual[device].service_rank for device in healthy} == {len(faulty) + 1}


def test_steep_daily_peak_with_sparse_readings_is_not_a_fault(spark):
    school_day = [
        540.0,
        550.0,
        530.0,
        560.0,
        800.0,
        1350.0,
        1800.0,
        1400.0,
        750.0,
        570.0,
        520.0,
    ]
    rows = [
        make_reading("class", at(days=days, hours=2 * step), co2 + days % 3)
        for days in range(DAYS)
        for step, co2 in enumerate(school_day)
    ]
    (actual,) = diagnose(
        make_readings_df(spark, rows), make_devices_df(spark)
    ).collect()
    assert (actual.diagnosis, actual.score) == ("healthy", 0)


def test_fault_rates_are_exact_and_max_score_devices_get_distinct_ranks(spark):
    def make_device_rows(
        device: str, n_readings: int, n_faulty: int, **overrides
    ) -> list[tuple]:
        records = [
            {"co2": 500.0 + n} | (overrides if n < n_faulty else {})
            for n in range(n_readings)
        ]
        return [
            make_reading(device, at(hours=n), **record)
            for n, record in enumerate(records)
        ]

    rows = make_device_rows("dry", 12, 12, humidity=None) + make_device_rows(
        "one glitch", 5, 1, co2=9999.0
    )
    rows += make_device_rows("bad", 100, 40, co2=9999.0)[::-1] + make_device_rows(
        "worse", 100, 80, humidity=255.0
    )
    rows += make_device_rows("new", 3, 0)
    actual = {
        row.device: row
        for row in diagnose(
            make_readings_df(spark, rows), make_devices_df(spark)
        ).collect()
    }
    assert (actual["dry"].missing_share, actual["dry"].diagnosis) == (1, "dead_channel")
    assert actual["one glitch"].error_share == 0.2
    assert (
        actual["one glitch"].diagnosis == actual["new"].diagnosis == "too_few_readings"
    )
    assert [(actual[x].service_rank, actual[x].score) for x in ("worse", "bad")] == [
        (1, 100),
        (2, 100),
    ]


def test_each_edge_case_device_gets_one_score_and_consistent_rank(spark, odd_fleet):
    actual = (
        diagnose(*load_readings_and_devices(spark, odd_fleet)).toArrow().to_pandas()
    )
    expected_devices = run_reference_sql_to_pandas(
        odd_fleet, "SELECT DISTINCT device FROM readings"
    ).device.dropna()
    assert sorted(actual.device) == sorted(expected_devices)
    assert actual.score.between(0, 100).all()
    assert (
        actual.service_rank == actual.severity.rank(method="min", ascending=False)
    ).all()


def simulate_room_readings(
    device, schedule, closed_rate=0.4, report_interval=1, constant_source=0
) -> Iterator[tuple]:
    """Simulate a week in ten-minute steps, yielding a reading every ``report_interval`` steps."""
    rng = np.random.default_rng(2)
    co2 = 430.0 + constant_source / closed_rate
    for step in range(7 * 24 * 6):
        state = schedule.get(step // 6 % 24, "vacant")
        temperature = {"occupied": 22, "airing": 18, "vacant": 21}[state] + rng.normal(
            0, 0.1
        )
        if step % report_interval == 0:
            yield make_reading(
                device,
                at(minutes=10 * step),
                co2 + rng.normal(0, 10),
                40.0,
                temperature,
            )
        air_change_rate = 4 if state == "airing" else closed_rate
        co2 += (
            450 * (state == "occupied")
            + constant_source
            - air_change_rate * (co2 - 430)
        ) / 6


@pytest.fixture(scope="module")
def states(spark):
    rows = [
        row
        for name, room in ROOMS.items()
        for row in simulate_room_readings(name, *room)
    ]
    rows += [
        make_reading("frozen", at(hours=n), 500.0 + n if n < 30 else 1800.0)
        for n in range(43)
    ]
    rows += [
        make_reading("pausing", at(hours=n), co2)
        for n, co2 in ((0, 450.0), (1, 1500.0), (9, 1400.0))
    ]
    rows += simulate_room_readings("plants", CONTINUOUS_OCCUPANCY_SCHEDULE)
    devices_df = make_devices_df(
        spark, ("plants", "Greenhouse"), ("pausing", "Hall"), ("draughty", "Hall")
    )
    result = (
        room_states(make_readings_df(spark, rows), devices_df).toArrow().to_pandas()
    )
    return dict(list(result.sort_values("hour_start").groupby("device")))


@pytest.mark.parametrize("device", ROOMS)
def test_inferred_room_states_match_simulation(states, device):
    (schedule, closed_rate, *_), actual = ROOMS[device], states[device]
    expected = actual.hour_start.dt.hour.map(lambda hour: schedule.get(hour, "vacant"))
    recall = (actual.state == expected).groupby(expected).mean()
    assert (recall >= 0.9).all(), recall
    assert actual.closed_rate.iloc[0] == pytest.approx(closed_rate, rel=0.2)


def test_hours_without_evidence_are_unknown(states):
    assert (
        states["frozen"].unknown_because.tolist() == [None] * 30 + ["stuck_sensor"] * 13
    )
    assert states["pausing"].state.tolist() == ["occupied", "unknown", "unknown"]
    assert set(states["plants"].state) == {"vacant", "unknown"}


def test_device_without_usable_co2_decay_falls_back_to_area_rate(states):
    assert (
        states["pausing"].closed_rate.iloc[0] == states["draughty"].closed_rate.iloc[0]
    )


def test_each_edge_case_hour_with_valid_co2_gets_one_state(spark, odd_fleet):
    actual = (
        room_states(*load_readings_and_devices(spark, odd_fleet)).toArrow().to_pandas()
    )
    expected_hours = run_reference_sql_to_pandas(
        odd_fleet,
        """SELECT DISTINCT device, date_trunc('hour', timestamp) AS hour_start FROM readings
        WHERE CO2_level BETWEEN 300 AND 9000""",
    ).dropna()
    assert (
        len(actual)
        == len(actual.merge(expected_hours, validate="1:1"))
        == len(expected_hours)
    )
    assert set(actual.state) == {"occupied", "airing", "vacant", "unknown"}
