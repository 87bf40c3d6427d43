"""Streaming jobs end equal to the batch reports, across a stop, a restart and late files."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chronicle.plans import claims as claims_plans
from chronicle.plans import parking, prescriptions
from chronicle.sources.tables import read_table
from chronicle.storage import fresh_folder
from chronicle.streaming import claims as claims_stream
from chronicle.streaming import parking as parking_stream
from chronicle.streaming import prescriptions as rx_stream
from tests.compare import bag, data_dir


def _waves(df, n=2):
    h = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(h == i) for i in range(n)]


def _same(a, b):
    cols = a.columns
    assert bag(tuple(r) for r in a.collect()) == bag(tuple(r) for r in b.select(*cols).collect())


def _run_in_waves(spark, table, run):
    """Feed ``table`` in two waves of files; run the job after each wave, rerun it once more."""
    feed = fresh_folder(spark, "feed")
    base = fresh_folder(spark, "job")
    output, checkpoint = f"{base}/out", f"{base}/chk"
    for wave in _waves(table):
        wave.repartition(2).write.mode("append").parquet(feed)
        run(feed, output, checkpoint)
    run(feed, output, checkpoint)  # nothing new: must change nothing
    return output


def test_daily_usage_and_first_fill_streams(spark):
    fills = read_table(spark, data_dir("odd"), "prescriptions")
    parsed = prescriptions.parse_dates(fills)
    out = _run_in_waves(spark, fills, lambda f, o, c: rx_stream.run_daily_usage(spark, f, o, c, 1))
    _same(prescriptions.daily_usage(parsed), rx_stream.read_daily_usage(spark, out))
    out = _run_in_waves(spark, fills, lambda f, o, c: rx_stream.run_first_fill(spark, f, o, c, 1))
    dated = parsed.where("patient_uuid IS NOT NULL AND drug IS NOT NULL AND prescriptiondate IS NOT NULL")
    want = dated.groupBy("patient_uuid", "drug").agg(
        F.min("prescriptiondate").alias("first_date"), F.count(F.lit(1)).alias("fills")
    )
    _same(want, rx_stream.read_first_fill(spark, out))


def test_running_usage_and_followed_dose_streams(spark):
    fills = read_table(spark, data_dir("sf0.001"), "prescriptions")
    parsed = prescriptions.parse_dates(fills)
    out = _run_in_waves(spark, fills, lambda f, o, c: rx_stream.run_running_usage(spark, f, o, c, 2))
    _same(prescriptions.running_usage(parsed, ["patient_uuid"]), rx_stream.read_running_usage(spark, out))
    out = _run_in_waves(spark, fills, lambda f, o, c: rx_stream.run_followed_dose(spark, f, o, c, 2))
    _same(prescriptions.followed_dose(parsed, ["patient_uuid"]), rx_stream.read_followed_dose(spark, out))


def test_parking_streams(spark):
    folder = data_dir("odd")
    station, info = read_table(spark, folder, "station"), read_table(spark, folder, "parking_info")
    out = _run_in_waves(
        spark, info, lambda f, o, c: parking_stream.run_running_total(spark, station, f, o, c, 1)
    )
    _same(parking.global_running(parking.enrich(station, info)), parking_stream.read_running_total(spark, out))
    out = _run_in_waves(
        spark, info, lambda f, o, c: parking_stream.run_monthly_totals(spark, station, f, o, c, 1)
    )
    summary = parking.occupancy_summary(parking.enrich(station, info))
    _same(summary.select("station_id", "year", "month", "readings", "total_cars"),
          parking_stream.read_monthly_totals(spark, out))


def test_claim_streams(spark):
    folder = data_dir("odd")
    claims, revisions = read_table(spark, folder, "claims"), read_table(spark, folder, "claims_revision")
    feed_c, feed_r = fresh_folder(spark, "feed"), fresh_folder(spark, "feed")
    base = fresh_folder(spark, "job")
    # Revisions arrive before their base lines.
    for c_wave, r_wave in [(None, revisions), (claims, None)]:
        if c_wave is not None:
            c_wave.write.mode("append").parquet(feed_c)
        else:
            claims.limit(0).write.mode("append").parquet(feed_c)
        if r_wave is not None:
            r_wave.write.mode("append").parquet(feed_r)
        claims_stream.run_versions(spark, feed_c, feed_r, f"{base}/v", f"{base}/vc", 1)
        claims_stream.run_current_state(spark, feed_c, feed_r, f"{base}/s", f"{base}/sc", 1)
    _same(claims_plans.versions(claims, revisions, latest_only=False),
          claims_stream.read_versions(spark, f"{base}/v"))
    _same(claims_plans.current_lines(claims, revisions),
          claims_stream.read_current_state(spark, f"{base}/s"))


def test_a_second_feed_with_its_own_checkpoint_is_kept(spark):
    fills = read_table(spark, data_dir("sf0.001"), "prescriptions")
    base = fresh_folder(spark, "job")
    for n, wave in enumerate(_waves(fills)):
        feed = fresh_folder(spark, "feed")
        wave.write.mode("append").parquet(feed)
        rx_stream.run_daily_usage(spark, feed, f"{base}/out", f"{base}/checkpoint{n}")
    _same(prescriptions.daily_usage(prescriptions.parse_dates(fills)), rx_stream.read_daily_usage(spark, f"{base}/out"))


def test_a_batch_writes_its_own_changes_only(spark):
    fills = spark.range(3000).selectExpr(
        "cast(id % 1500 as string) patient_uuid", "'d' drug", "'01/02/2021' prescriptiondate",
        "1 mg", "1 quantity", "1 dosage",
    )
    feed, base = fresh_folder(spark, "feed"), fresh_folder(spark, "job")
    for rows in (fills, fills.limit(200)):
        rows.write.mode("append").parquet(feed)
        rx_stream.run_daily_usage(spark, feed, f"{base}/out", f"{base}/checkpoint")
    assert spark.read.parquet(f"{base}/out").groupBy("batch").count().orderBy("batch").collect()[1][1] == 200


def test_a_batch_written_twice_counts_once(spark):
    """A job that stops between writing a batch and noting its progress writes the batch again."""
    fills = read_table(spark, data_dir("odd"), "prescriptions")
    feed, base = fresh_folder(spark, "feed"), fresh_folder(spark, "job")
    fills.write.parquet(feed)
    rx_stream.run_daily_usage(spark, feed, f"{base}/out", f"{base}/checkpoint")
    again = spark.createDataFrame(spark.read.parquet(f"{base}/out").toArrow())
    again.write.mode("append").parquet(f"{base}/out")
    _same(prescriptions.daily_usage(prescriptions.parse_dates(fills)), rx_stream.read_daily_usage(spark, f"{base}/out"))


HEADER = "Patient_UUID,drug,PRESCRIPTIONDATE,mg,quantity,dosage\n"
# Made-up fill lines: the first four are usable.
LINES = [
    'p1," Drug ""XR"", tab",01/02/2021,5,10,1',
    "p1, é ,,,,",
    ',"",28/02/2021,-5,+10,2147483647',
    "p1,x,01/02/2021,5,10,1",
    "p1,x,1/2/2021,5,10,1",
    "p1,x,31/02/2021,5,10,1",
    'p1,x,"",5,10,1',
    "p1,x, 01/02/2021,5,10,1",
    "p1,x,01/02/2021,5.0,10,1",
    'p1,x,01/02/2021,"",10,1',
    "p1,x,01/02/2021,5,2147483648,1",
    "p1,x,01/02/2021,5,10",
    "p1,x,01/02/2021,5,10,1,",
    "patient_uuid,drug,prescriptiondate,mg,quantity,dosage",
    'p1,"x,01/02/2021,5,10,1',
]


def test_text_feed_holds_every_line_once(spark, tmp_path):
    base = fresh_folder(spark, "job")
    feed = tmp_path / "feed"
    feed.mkdir()
    lines = LINES * 3 + LINES[3:5]
    for n in range(4):
        (feed / f"{n}.csv").write_text(HEADER + "".join(line + "\n" for line in lines[n::4]), encoding="utf-8")
        if n % 2:
            rx_stream.run_text_feed(spark, str(feed), f"{base}/out", f"{base}/checkpoint", files_per_batch=1)
    fills = rx_stream.read_text_feed(spark, f"{base}/out").selectExpr(
        "patient_uuid", "drug", "cast(prescriptiondate as string)", "mg", "quantity", "dosage"
    )
    assert bag(fills.collect()) == bag([
        ("p1", ' Drug "XR", tab', "2021-02-01", 5, 10, 1),
        ("p1", " é ", None, None, None, None),
        (None, "", "2021-02-28", -5, 10, 2147483647),
        ("p1", "x", "2021-02-01", 5, 10, 1),
    ] * 3 + [("p1", "x", "2021-02-01", 5, 10, 1)])
    aside = rx_stream.read_quarantined_lines(spark, f"{base}/out").collect()
    assert sorted(r.line for r in aside) == sorted(LINES[4:] * 3 + LINES[4:5])


def test_text_feed_stops_at_a_wrong_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("drug,patient_uuid,prescriptiondate,mg,quantity,dosage\np,x,,1,1,1\n")
    base = fresh_folder(spark, "job")
    with pytest.raises(StreamingQueryException, match=r"a\.csv"):
        rx_stream.run_text_feed(spark, str(tmp_path), f"{base}/out", f"{base}/checkpoint")


def test_streams_read_text_feeds_too(spark):
    readings = read_table(spark, data_dir("odd"), "parking_info")
    station = read_table(spark, data_dir("odd"), "station")
    feed, base = fresh_folder(spark, "feed"), fresh_folder(spark, "job")
    readings.repartition(2).write.option("header", True).csv(feed)
    parking_stream.run_monthly_totals(spark, station, feed, f"{base}/out", f"{base}/checkpoint", text=True)
    want = parking.occupancy_summary(parking.enrich(station, readings))
    _same(want.select("station_id", "year", "month", "readings", "total_cars"),
          parking_stream.read_monthly_totals(spark, f"{base}/out"))
