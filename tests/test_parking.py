"""Parking reports on a small hand-built example (made-up stations and readings)."""

from __future__ import annotations

from tests.compare import nulls_first

import pytest

from chronicle.plans import parking

STATIONS = [(1, "North", 100), (2, "South", 50), (3, "North", 20), (4, "Idle", 10)]
# station_id, year, month, cars, percent: station 9 does not exist, one NULL station.
READINGS = [
    (1, 2020, 12, 10, 10.0),
    (2, 2021, None, 2, 4.0),
    (1, 2021, 1, 20, 20.0),
    (3, 2021, 1, 7, 35.0),
    (2, 2021, 1, 5, 10.0),
    (2, 2021, 2, None, None),
    (1, 2021, 12, 30, 30.0),
    (2, 2021, 13, 1, 2.0),
    (9, 2021, 1, 99, 99.0),
    (None, 2021, 1, 5, 5.0),
]


@pytest.fixture()
def tables(spark):
    station = spark.createDataFrame(
        STATIONS, "station_id bigint, station_name string, number_of_spaces int"
    )
    info = spark.createDataFrame(
        READINGS,
        "station_id bigint, year int, month int, number_of_cars_parked int, percent_filled double",
    )
    return station, info


def test_enrich_drops_unmatched_and_reads_null_as_zero(tables):
    e = parking.enrich(*tables)
    assert e.count() == 8
    row = e.where("station_id = 2 AND month = 2").first()
    assert (row.number_of_cars_parked, row.percent_filled) == (0, 0.0)


def test_global_running_through_end_of_month(tables):
    rows = parking.global_running(parking.enrich(*tables)).collect()
    got = nulls_first((r.year, r.month, r.number_of_cars_parked, r.cumulative_sum) for r in rows)
    assert got == [
        (2020, 12, 10, 10),
        (2021, None, 2, 12),
        (2021, 1, 5, 44),
        (2021, 1, 7, 44),
        (2021, 1, 20, 44),
        (2021, 2, 0, 44),
        (2021, 12, 30, 74),
        (2021, 13, 1, 75),
    ]


def test_station_running_merges_shared_names(tables):
    rows = parking.station_running(parking.enrich(*tables)).collect()
    north = nulls_first(
        (r.year, r.month, r.total_cars, r.cumulative_sum) for r in rows if r.station_name == "North"
    )
    assert north == [(2020, 12, 10, 10), (2021, 1, 27, 37), (2021, 12, 30, 67)]


def test_month_names_and_top_ranking(tables):
    e = parking.enrich(*tables)
    labels = {(r.station_name, r.month_name): r.total_cars for r in parking.by_month_name(e).collect()}
    assert labels[("North", "January")] == 27
    assert labels[("South", "Invalid month number")] == 1
    assert labels[("South", None)] == 2
    top = parking.busiest_top(e, 3).collect()
    assert [(r.rank, r.station_name, r.total_cars) for r in top] == [
        (1, "North", 30),
        (2, "North", 27),
        (3, "North", 10),
    ]


def test_quarantines_partition_the_readings(tables):
    station, info = tables
    orphans = parking.orphan_observations(station, info)
    assert nulls_first((r.station_id, r.reason) for r in orphans.collect()) == [
        (None, "null_station"),
        (9, "unknown_station"),
    ]
    assert orphans.count() + parking.enrich(station, info).count() == info.count()
    invalid = parking.invalid_periods(info).collect()
    assert nulls_first(r.reason for r in invalid) == ["invalid_month", "null_month"]
    idle = parking.stations_without_observations(station, info).collect()
    assert [r.station_id for r in idle] == [4]
