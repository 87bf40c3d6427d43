"""Reports do not depend on the caller's ANSI setting."""

from __future__ import annotations

import pytest

from chronicle.plans import claims, parking, prescriptions
from chronicle.plans import claims_sql as C
from chronicle.plans import parking_sql as PK
from chronicle.plans import prescriptions_sql as RX
from tests.compare import assert_same_bag, data_dir

CASES = [
    (prescriptions.rx_parse_dates, RX.PARSED_FILLS_SQL),
    (prescriptions.rx_running_usage, RX.RUNNING_USAGE_SQL),
    (prescriptions.rx_proportion_of_days_covered, RX.DAYS_COVERED_SQL),
    (parking.parking_global_running, PK.GLOBAL_RUNNING_SQL),
    (claims.claims_versions, C.VERSIONS_SQL),
]


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_reports_under_both_ansi_settings(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        folder = data_dir("odd")
        for report, sql in CASES:
            assert_same_bag(report(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
