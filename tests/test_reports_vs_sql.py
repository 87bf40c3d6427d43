"""Every report equals its reference SQL, run in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from chronicle.plans import claim_state, claims, parking, prescriptions, quarantine, sql
from chronicle.plans import claims_sql as C
from chronicle.plans import parking_sql as PK
from chronicle.plans import prescriptions_sql as RX
from chronicle.plans.daily_counts import UNUSUAL_MONTHS_SQL, parking_unusual_months
from chronicle.plans.development import DEVELOPMENT_SQL, claims_development
from chronicle.plans.drug_overlaps import OVERLAPPING_DRUGS_SQL, rx_overlapping_drugs
from chronicle.plans.treatment_courses import REFILL_SURVIVAL_SQL, rx_refill_survival
from tests.compare import assert_same_bag, data_dir

CASES = [
    (parking.parking_enriched, PK.ENRICHED_SQL),
    (sql.sql_over_views, PK.ENRICHED_SQL),
    (parking.parking_global_running, PK.GLOBAL_RUNNING_SQL),
    (parking.parking_global_running_by_period, PK.RUNNING_BY_PERIOD_SQL),
    (parking.parking_by_month_name, PK.BY_MONTH_NAME_SQL),
    (parking.parking_busiest, PK.BUSIEST_SQL),
    (parking.parking_busiest_top20, PK.BUSIEST_TOP20_SQL),
    (parking.parking_busiest_month_per_station, PK.BUSIEST_MONTH_PER_STATION_SQL),
    (parking.parking_station_running, PK.STATION_RUNNING_SQL),
    (parking.parking_station_id_running, PK.STATION_ID_RUNNING_SQL),
    (parking.parking_station_running_yearly, PK.STATION_RUNNING_YEARLY_SQL),
    (parking.parking_occupancy_summary, PK.OCCUPANCY_SUMMARY_SQL),
    (parking.parking_stations_without_observations, PK.STATIONS_WITHOUT_OBSERVATIONS_SQL),
    (quarantine.parking_invalid_periods, PK.INVALID_PERIODS_SQL),
    (quarantine.parking_orphan_observations, PK.ORPHAN_OBSERVATIONS_SQL),
    (sql.month_name_sql, PK.MONTH_NAME_SQL),
    (prescriptions.rx_parse_dates, RX.PARSED_FILLS_SQL),
    (prescriptions.rx_running_usage, RX.RUNNING_USAGE_SQL),
    (prescriptions.rx_running_usage_per_drug, RX.RUNNING_USAGE_PER_DRUG_SQL),
    (prescriptions.rx_first_30_days_usage, RX.FIRST_30_DAYS_USAGE_SQL),
    (prescriptions.rx_first_fill_min, RX.FIRST_FILL_MIN_SQL),
    (prescriptions.rx_first_fill_rank, RX.FIRST_FILL_RANK_SQL),
    (prescriptions.rx_first_fill_chronological, RX.FIRST_FILL_CHRONOLOGICAL_SQL),
    (prescriptions.rx_days_to_next, RX.DAYS_TO_NEXT_SQL),
    (prescriptions.rx_daily_usage, RX.DAILY_USAGE_SQL),
    (prescriptions.rx_daily_usage_running_dose, RX.DAILY_USAGE_RUNNING_DOSE_SQL),
    (prescriptions.rx_period_dose, RX.PERIOD_DOSE_SQL),
    (prescriptions.rx_monthly_dose, RX.MONTHLY_DOSE_SQL),
    (prescriptions.rx_patient_daily_dose, RX.PATIENT_DAILY_DOSE_SQL),
    (prescriptions.rx_followed_dose, RX.FOLLOWED_DOSE_SQL),
    (prescriptions.rx_followed_dose_same_drug, RX.FOLLOWED_DOSE_SAME_DRUG_SQL),
    (prescriptions.rx_any_followed_total, RX.ANY_FOLLOWED_TOTAL_SQL),
    (prescriptions.rx_with_followed_total, RX.WITH_FOLLOWED_TOTAL_SQL),
    (prescriptions.rx_followed_running_dose, RX.FOLLOWED_RUNNING_DOSE_SQL),
    (prescriptions.rx_late_refills, RX.LATE_REFILLS_SQL),
    (prescriptions.rx_refill_gap_stats, RX.REFILL_GAP_STATS_SQL),
    (prescriptions.rx_treatment_episodes, RX.TREATMENT_EPISODES_SQL),
    (prescriptions.rx_anchored_30_day_windows, RX.ANCHORED_30_DAY_WINDOWS_SQL),
    (quarantine.rx_unparsable_dates, RX.UNPARSABLE_DATES_SQL),
    (prescriptions.rx_duplicate_fills, RX.DUPLICATE_FILLS_SQL),
    (prescriptions.rx_patient_drug_summary, RX.PATIENT_DRUG_SUMMARY_SQL),
    (prescriptions.rx_drug_daily_usage, RX.DRUG_DAILY_USAGE_SQL),
    (
        prescriptions.rx_distinct_patients_per_drug_month_approx,
        RX.DISTINCT_PATIENTS_PER_DRUG_MONTH_SQL,
    ),
    (prescriptions.rx_proportion_of_days_covered, RX.DAYS_COVERED_SQL),
    (claims.claims_history, C.HISTORY_SQL),
    (claims.claims_versions, C.VERSIONS_SQL),
    (claims.claims_versions_latest, C.VERSIONS_LATEST_SQL),
    (claims.claims_versions_by_date, C.VERSIONS_BY_DATE_SQL),
    (claims.claims_overlay, C.OVERLAY_SQL),
    (claims.claims_latest_revision, C.LATEST_REVISION_SQL),
    (claims.claims_next_version, C.NEXT_VERSION_SQL),
    (claims.claims_amount_changes, C.AMOUNT_CHANGES_SQL),
    (claims.claims_versions_validity, C.VERSIONS_VALIDITY_SQL),
    (claim_state.claims_revision_upsert, C.CURRENT_LINES_SQL),
    (claims.claims_current_totals, C.CURRENT_TOTALS_SQL),
    (claims.claims_monthly_amounts, C.MONTHLY_AMOUNTS_SQL),
    (claims.claims_duplicate_base_lines, C.DUPLICATE_BASE_LINES_SQL),
    (claims.claims_amount_history, C.AMOUNT_HISTORY_SQL),
    (quarantine.claims_orphan_revisions, C.ORPHAN_REVISIONS_SQL),
    (parking.parking_like_for_like, PK.LIKE_FOR_LIKE_SQL),
    (claims_development, DEVELOPMENT_SQL),
    (rx_overlapping_drugs, OVERLAPPING_DRUGS_SQL),
    (rx_refill_survival, REFILL_SURVIVAL_SQL),
    (parking_unusual_months, UNUSUAL_MONTHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,reference", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_reference_sql(spark, report, reference, folder):
    path = data_dir(folder)
    assert_same_bag(report(spark, path), path, reference)
