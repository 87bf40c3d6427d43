"""The command line runs a report and a whole job into fresh output folders."""

from __future__ import annotations

import os

from chronicle.__main__ import REPORTS, main
from chronicle.storage import fresh_folder
from tests.compare import data_dir


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "parking_busiest" in names and "claims_amount_history" in names
    assert set(names) == set(REPORTS)


def test_report_and_job(spark):
    out = fresh_folder(spark, "cli")
    assert main(["report", "rx_late_refills", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0

    # A made-up text feed of two readings and one station.
    feeds = fresh_folder(spark, "cli-feeds")
    os.makedirs(f"{feeds}/station")
    os.makedirs(f"{feeds}/readings")
    with open(f"{feeds}/station/part-0.csv", "w") as f:
        f.write("station_id,station_name,number_of_spaces\n1,North,10\n")
    with open(f"{feeds}/readings/part-0.csv", "w") as f:
        f.write("station_id,year,month,number_of_cars_parked,percent_filled\n"
                "1,2021,1,5,50.0\n1,2021,2,,\n")
    job_out = fresh_folder(spark, "cli-job")
    args = ["job", "parking", "--station", f"{feeds}/station", "--readings", f"{feeds}/readings",
            "--out", job_out]
    assert main(args) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{job_out}/result").collect())
    assert rows == [("North", 0, 2021, 2, 5), ("North", 5, 2021, 1, 5)]
    assert spark.read.parquet(f"{job_out}/enriched").count() == 2
