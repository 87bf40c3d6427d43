"""Command line: run a whole batch job or write one report.

    spark-submit -m chronicle job parking --station S --readings R --out OUT
    spark-submit -m chronicle job prescriptions --fills F --out OUT
    spark-submit -m chronicle job claims --claims C --revisions V --out OUT
    spark-submit -m chronicle report parking_busiest --tables DIR --out OUT
    python -m chronicle list

Inputs of jobs are folders of comma-separated files with a header row;
``--tables`` is a folder of Parquet tables named after the feeds. Outputs
are written as Parquet to folders that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from chronicle.plans import (
    claim_state,
    claims,
    daily_counts,
    development,
    drug_overlaps,
    jobs,
    models,
    parking,
    prescriptions,
    quarantine,
    sql,
    treatment_courses,
)

REPORTS = {
    **{n: getattr(parking, n) for n in dir(parking) if n.startswith("parking_")},
    **{n: getattr(prescriptions, n) for n in dir(prescriptions) if n.startswith("rx_")},
    **{n: getattr(claims, n) for n in dir(claims) if n.startswith("claims_")},
    "claims_revision_upsert": claim_state.claims_revision_upsert,
    "parking_invalid_periods": quarantine.parking_invalid_periods,
    "parking_orphan_observations": quarantine.parking_orphan_observations,
    "rx_unparsable_dates": quarantine.rx_unparsable_dates,
    "claims_orphan_revisions": quarantine.claims_orphan_revisions,
    "sql_over_views": sql.sql_over_views,
    "month_name_sql": sql.month_name_sql,
    "parking_occupancy_forecast": models.parking_occupancy_forecast,
    "rx_refill_within_30_days_model": models.rx_refill_within_30_days_model,
    "parking_unusual_months": daily_counts.parking_unusual_months,
    "rx_refill_survival": treatment_courses.rx_refill_survival,
    "rx_drug_sequences": treatment_courses.rx_drug_sequences,
    "rx_overlapping_drugs": drug_overlaps.rx_overlapping_drugs,
    "claims_development": development.claims_development,
}


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="chronicle", description=__doc__.split("\n\n")[0])
    sub = ap.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a whole batch job over text feeds")
    job.add_argument("name", choices=["parking", "prescriptions", "claims"])
    for opt in ["--station", "--readings", "--fills", "--claims", "--revisions"]:
        job.add_argument(opt)
    job.add_argument("--out", required=True)
    rep = sub.add_parser("report", help="write one report computed from Parquet tables")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    sub.add_parser("list", help="list the report names")
    return ap


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` and run the chosen job or report; returns the exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"chronicle-{args.name}").getOrCreate()
    if args.command == "job":
        needed = {
            "parking": ["station", "readings"],
            "prescriptions": ["fills"],
            "claims": ["claims", "revisions"],
        }[args.name]
        missing = [n for n in needed if getattr(args, n) is None]
        if missing:
            raise SystemExit(f"job {args.name} needs --{' --'.join(missing)}")
        if args.name == "parking":
            result = jobs.run_parking_job(spark, args.station, args.readings, args.out)
        elif args.name == "prescriptions":
            result = jobs.run_prescription_job(spark, args.fills, args.out)
        else:
            result = jobs.run_claims_job(spark, args.claims, args.revisions, args.out)
        print(f"{args.name}: {result.count()} result rows written to {args.out}/result")
    else:
        REPORTS[args.name](spark, args.tables).write.parquet(args.out)
        print(f"{args.name} written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
