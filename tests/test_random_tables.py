"""Reports equal their reference SQL on randomly generated small tables with odd rows.

The tables are made up for the test: few keys so that groups, ties and
repeats are common, NULLs in every column, junk and impossible date texts,
and revisions that tie with their base rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chronicle.plans import claim_state, claims, parking, prescriptions, quarantine
from chronicle.plans import claims_sql as C
from chronicle.plans import parking_sql as PK
from chronicle.plans import prescriptions_sql as RX
from chronicle.sources.schemas import SCHEMAS
from tests.compare import assert_same_bag

SETTINGS = settings(
    max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

ints = st.one_of(st.none(), st.integers(min_value=-1, max_value=4))
day_texts = st.one_of(
    st.none(),
    st.sampled_from(
        ["01/01/2021", "15/01/2021", "30/01/2021", "14/02/2021", "15/02/2021", "31/02/2021",
         "1/2/2021", "2021-01-15", " 15/01/2021", "", "unknown", "01/03/2021", "31/03/2021"]
    ),
)
fills = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "P1", None]),
        st.sampled_from(["A", "a", "B", None]),
        day_texts,
        ints,
        ints,
        ints,
    ),
    max_size=40,
)
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2021, 1, 1), max_value=dt.date(2021, 3, 1)))
amounts = st.one_of(st.none(), st.sampled_from([10.0, 20.5, -5.0, 100.0]))
codes = st.sampled_from(["A", "a", " A", None])
claim_ids = st.sampled_from([1, 2, None])
line_ids = st.sampled_from([1, 2, None])
base_lines = st.lists(st.tuples(claim_ids, line_ids, dates, amounts, codes), max_size=15)
revision_lines = st.lists(
    st.tuples(claim_ids, line_ids, dates, amounts, codes, st.one_of(st.none(), st.integers(1, 3))),
    max_size=15,
)
stations = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["North", "north", "South", None]), ints),
    max_size=5,
)
readings = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)),
        st.one_of(st.none(), st.sampled_from([2020, 2021])),
        st.one_of(st.none(), st.sampled_from([0, 1, 2, 12, 13])),
        ints,
        st.one_of(st.none(), st.sampled_from([0.0, 50.5, 120.0])),
    ),
    max_size=30,
)


def _write(folder: str, name: str, rows: list[tuple]) -> None:
    schema = SCHEMAS[name]
    arrow_types = {
        "LongType()": pa.int64(), "IntegerType()": pa.int32(), "DoubleType()": pa.float64(),
        "StringType()": pa.string(), "DateType()": pa.date32(),
    }
    fields = [pa.field(f.name, arrow_types[repr(f.dataType)]) for f in schema.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(fields, cols)})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


RX_CASES = [
    (prescriptions.rx_running_usage, RX.RUNNING_USAGE_SQL),
    (prescriptions.rx_running_usage_per_drug, RX.RUNNING_USAGE_PER_DRUG_SQL),
    (prescriptions.rx_first_30_days_usage, RX.FIRST_30_DAYS_USAGE_SQL),
    (prescriptions.rx_first_fill_min, RX.FIRST_FILL_MIN_SQL),
    (prescriptions.rx_first_fill_rank, RX.FIRST_FILL_RANK_SQL),
    (prescriptions.rx_days_to_next, RX.DAYS_TO_NEXT_SQL),
    (prescriptions.rx_daily_usage_running_dose, RX.DAILY_USAGE_RUNNING_DOSE_SQL),
    (prescriptions.rx_period_dose, RX.PERIOD_DOSE_SQL),
    (prescriptions.rx_followed_dose, RX.FOLLOWED_DOSE_SQL),
    (prescriptions.rx_followed_dose_same_drug, RX.FOLLOWED_DOSE_SAME_DRUG_SQL),
    (prescriptions.rx_any_followed_total, RX.ANY_FOLLOWED_TOTAL_SQL),
    (prescriptions.rx_followed_running_dose, RX.FOLLOWED_RUNNING_DOSE_SQL),
    (prescriptions.rx_late_refills, RX.LATE_REFILLS_SQL),
    (prescriptions.rx_treatment_episodes, RX.TREATMENT_EPISODES_SQL),
    (prescriptions.rx_anchored_30_day_windows, RX.ANCHORED_30_DAY_WINDOWS_SQL),
    (quarantine.rx_unparsable_dates, RX.UNPARSABLE_DATES_SQL),
    (prescriptions.rx_proportion_of_days_covered, RX.DAYS_COVERED_SQL),
]


@SETTINGS
@given(rows=fills)
def test_prescription_reports_on_random_fills(spark, rows):
    folder = _folder()
    _write(folder, "prescriptions", rows)
    for report, sql in RX_CASES:
        assert_same_bag(report(spark, folder), folder, sql)


CLAIM_CASES = [
    (claims.claims_versions, C.VERSIONS_SQL),
    (claims.claims_versions_by_date, C.VERSIONS_BY_DATE_SQL),
    (claims.claims_overlay, C.OVERLAY_SQL),
    (claims.claims_latest_revision, C.LATEST_REVISION_SQL),
    (claims.claims_next_version, C.NEXT_VERSION_SQL),
    (claims.claims_amount_changes, C.AMOUNT_CHANGES_SQL),
    (claims.claims_versions_validity, C.VERSIONS_VALIDITY_SQL),
    (claim_state.claims_revision_upsert, C.CURRENT_LINES_SQL),
    (claims.claims_duplicate_base_lines, C.DUPLICATE_BASE_LINES_SQL),
    (claims.claims_amount_history, C.AMOUNT_HISTORY_SQL),
    (quarantine.claims_orphan_revisions, C.ORPHAN_REVISIONS_SQL),
]


@SETTINGS
@given(base=base_lines, revisions=revision_lines)
def test_claim_reports_on_random_lines(spark, base, revisions):
    folder = _folder()
    _write(folder, "claims", base)
    _write(folder, "claims_revision", revisions)
    for report, sql in CLAIM_CASES:
        assert_same_bag(report(spark, folder), folder, sql)


PARKING_CASES = [
    (parking.parking_global_running, PK.GLOBAL_RUNNING_SQL),
    (parking.parking_global_running_by_period, PK.RUNNING_BY_PERIOD_SQL),
    (parking.parking_by_month_name, PK.BY_MONTH_NAME_SQL),
    (parking.parking_busiest_top20, PK.BUSIEST_TOP20_SQL),
    (parking.parking_busiest_month_per_station, PK.BUSIEST_MONTH_PER_STATION_SQL),
    (parking.parking_station_running_yearly, PK.STATION_RUNNING_YEARLY_SQL),
    (parking.parking_occupancy_summary, PK.OCCUPANCY_SUMMARY_SQL),
    (parking.parking_stations_without_observations, PK.STATIONS_WITHOUT_OBSERVATIONS_SQL),
    (quarantine.parking_orphan_observations, PK.ORPHAN_OBSERVATIONS_SQL),
]


@SETTINGS
@given(station_rows=stations, reading_rows=readings)
def test_parking_reports_on_random_readings(spark, station_rows, reading_rows):
    folder = _folder()
    # Repeated station ids are exact copies, as the station feed promises.
    by_id = {}
    for sid, name, spaces in station_rows:
        by_id.setdefault(sid, (sid, name, spaces))
    station = [by_id[r[0]] for r in station_rows]
    _write(folder, "station", station)
    _write(folder, "parking_info", reading_rows)
    for report, sql in PARKING_CASES:
        assert_same_bag(report(spark, folder), folder, sql)


def test_results_do_not_depend_on_partitioning(spark):
    from tests.compare import bag, data_dir

    from chronicle.sources.tables import read_table

    fills_df = read_table(spark, data_dir("odd"), "prescriptions")
    parsed = prescriptions.parse_dates(fills_df)
    shuffled = prescriptions.parse_dates(fills_df.repartition(13).sortWithinPartitions("mg"))
    for fn in (
        lambda p: prescriptions.running_usage(p, ["patient_uuid"]),
        lambda p: prescriptions.followed_dose(p, ["patient_uuid"]),
        prescriptions.anchored_30_day_windows,
    ):
        assert bag(tuple(r) for r in fn(parsed).collect()) == bag(
            tuple(r) for r in fn(shuffled).collect()
        )


def test_every_report_on_empty_tables(spark):
    from chronicle.plans import models
    from tests.test_reports_vs_sql import CASES

    folder = _folder()
    for name in SCHEMAS:
        _write(folder, name, [])
    for report, sql in CASES:
        assert_same_bag(report(spark, folder), folder, sql)
    assert models.parking_occupancy_forecast(spark, folder).count() == 0
    assert models.rx_refill_within_30_days_model(spark, folder).count() == 0
