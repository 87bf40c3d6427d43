"""Reference SQL (DuckDB dialect) stating what the prescription reports return.

Written in the direct form -- correlated EXISTS for follow-ups, windows over
raw tuples, a recursive CTE for anchored windows -- over a table named
``prescriptions``. Tests run them in DuckDB and compare with the Spark plans.
"""

PARSED_CTE = r"""
parsed AS (
  SELECT patient_uuid, drug,
         CASE WHEN regexp_full_match(prescriptiondate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(prescriptiondate, '%d/%m/%Y') AS DATE) END AS prescriptiondate,
         mg, quantity, dosage,
         CAST(mg AS BIGINT) * CAST(quantity AS BIGINT) AS usage,
         CAST(mg AS BIGINT) * CAST(dosage AS BIGINT) AS dose
  FROM prescriptions
)"""

FOLLOWED_ANY = """EXISTS (SELECT 1 FROM parsed o
   WHERE o.prescriptiondate BETWEEN r.prescriptiondate + 1 AND r.prescriptiondate + {days})"""

PARSED_FILLS_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, prescriptiondate, mg, quantity, dosage FROM parsed"""

RUNNING_USAGE_SQL = f"""WITH {PARSED_CTE},
t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate, mg, quantity, usage FROM parsed)
SELECT patient_uuid, drug, prescriptiondate, mg, quantity,
       CAST(SUM(usage) OVER (PARTITION BY patient_uuid ORDER BY prescriptiondate NULLS FIRST)
            AS BIGINT) AS cumulative_total_usage
FROM t"""

RUNNING_USAGE_PER_DRUG_SQL = f"""WITH {PARSED_CTE},
t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate, mg, quantity, usage FROM parsed)
SELECT patient_uuid, drug, prescriptiondate, mg, quantity,
       CAST(SUM(usage) OVER (PARTITION BY patient_uuid, drug ORDER BY prescriptiondate NULLS FIRST)
            AS BIGINT) AS cumulative_total_usage
FROM t"""

FIRST_30_DAYS_USAGE_SQL = f"""WITH {PARSED_CTE},
t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate, mg, quantity, usage FROM parsed),
s AS (SELECT *, MIN(prescriptiondate) OVER (PARTITION BY patient_uuid) AS start FROM t)
SELECT patient_uuid, drug, prescriptiondate, mg, quantity,
       CAST(SUM(CASE WHEN prescriptiondate IS NOT NULL AND start IS NOT NULL
                      AND date_diff('day', start, prescriptiondate) BETWEEN 0 AND 29
                     THEN usage ELSE 0 END)
            OVER (PARTITION BY patient_uuid, drug ORDER BY prescriptiondate NULLS FIRST)
            AS BIGINT) AS cumulative_total_usage
FROM s"""

FIRST_FILL_MIN_SQL = """
WITH t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate FROM prescriptions)
SELECT patient_uuid, drug, prescriptiondate,
       CAST(CASE WHEN prescriptiondate = MIN(prescriptiondate) OVER (PARTITION BY patient_uuid, drug)
            THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM t"""

FIRST_FILL_RANK_SQL = """
WITH t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate FROM prescriptions)
SELECT patient_uuid, drug, prescriptiondate,
       CAST(CASE WHEN ROW_NUMBER() OVER (PARTITION BY patient_uuid, drug
                                         ORDER BY prescriptiondate NULLS FIRST) = 1
            THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM t"""

FIRST_FILL_CHRONOLOGICAL_SQL = f"""WITH {PARSED_CTE},
t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate FROM parsed)
SELECT patient_uuid, drug, prescriptiondate,
       CAST(CASE WHEN prescriptiondate = MIN(prescriptiondate) OVER (PARTITION BY patient_uuid, drug)
            THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM t"""

DAYS_TO_NEXT_SQL = f"""WITH {PARSED_CTE},
t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate FROM parsed)
SELECT patient_uuid, drug, prescriptiondate,
       CAST(COALESCE(date_diff('day', prescriptiondate,
            LEAD(prescriptiondate) OVER (PARTITION BY patient_uuid, drug
                                         ORDER BY prescriptiondate NULLS FIRST)), 0) AS INTEGER)
         AS daysdiff
FROM t"""

DAILY_USAGE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, prescriptiondate, CAST(SUM(usage) AS BIGINT) AS total_usage
FROM parsed GROUP BY patient_uuid, drug, prescriptiondate"""

DAILY_USAGE_RUNNING_DOSE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, prescriptiondate, CAST(SUM(usage) AS BIGINT) AS total_usage,
       CAST(SUM(SUM(dose)) OVER (PARTITION BY patient_uuid ORDER BY prescriptiondate NULLS FIRST)
            AS BIGINT) AS cumulative_total
FROM parsed GROUP BY patient_uuid, drug, prescriptiondate"""

PERIOD_DOSE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, dosage, mg, prescriptiondate AS month_start,
       CAST(SUM(CASE WHEN prescriptiondate IS NOT NULL THEN dose END) AS BIGINT) AS total_dosage
FROM parsed GROUP BY patient_uuid, drug, dosage, mg, prescriptiondate"""

MONTHLY_DOSE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, dosage, mg, CAST(date_trunc('month', prescriptiondate) AS DATE) AS month_start,
       CAST(SUM(CASE WHEN prescriptiondate IS NOT NULL THEN dose END) AS BIGINT) AS total_dosage
FROM parsed GROUP BY ALL"""

PATIENT_DAILY_DOSE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, prescriptiondate, CAST(SUM(dose) AS BIGINT) AS total_dose
FROM parsed GROUP BY patient_uuid, prescriptiondate"""

FOLLOWED_DOSE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, prescriptiondate, CAST(SUM(dose) AS BIGINT) AS total_dose, drug, dosage, mg
FROM parsed r
WHERE patient_uuid IS NOT NULL AND prescriptiondate IS NOT NULL
  AND EXISTS (SELECT 1 FROM parsed o WHERE o.patient_uuid = r.patient_uuid
              AND o.prescriptiondate BETWEEN r.prescriptiondate + 1 AND r.prescriptiondate + 30)
GROUP BY patient_uuid, prescriptiondate, drug, dosage, mg"""

FOLLOWED_DOSE_SAME_DRUG_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, prescriptiondate, CAST(SUM(dose) AS BIGINT) AS total_dose, drug, dosage, mg
FROM parsed r
WHERE patient_uuid IS NOT NULL AND prescriptiondate IS NOT NULL AND drug IS NOT NULL
  AND EXISTS (SELECT 1 FROM parsed o WHERE o.patient_uuid = r.patient_uuid AND o.drug = r.drug
              AND o.prescriptiondate BETWEEN r.prescriptiondate + 1 AND r.prescriptiondate + 30)
GROUP BY patient_uuid, prescriptiondate, drug, dosage, mg"""

ANY_FOLLOWED_TOTAL_SQL = f"""WITH {PARSED_CTE}
SELECT CAST(SUM(dose) AS BIGINT) AS total_dosage FROM parsed r
WHERE prescriptiondate IS NOT NULL AND {FOLLOWED_ANY.format(days=30)}"""

WITH_FOLLOWED_TOTAL_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, dosage, mg, prescriptiondate,
       (SELECT CAST(SUM(dose) AS BIGINT) FROM parsed r
        WHERE prescriptiondate IS NOT NULL AND {FOLLOWED_ANY.format(days=30)}) AS total_dosage
FROM parsed"""

FOLLOWED_RUNNING_DOSE_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, mg, dosage, prescriptiondate,
       CAST(SUM(SUM(dose)) OVER (PARTITION BY patient_uuid ORDER BY prescriptiondate NULLS FIRST)
            AS BIGINT) AS cumulative_total
FROM parsed r
WHERE prescriptiondate IS NOT NULL AND {FOLLOWED_ANY.format(days=30)}
GROUP BY patient_uuid, drug, mg, dosage, prescriptiondate"""

_GAPS_CTE = """
t AS (SELECT DISTINCT patient_uuid, drug, prescriptiondate FROM parsed
      WHERE patient_uuid IS NOT NULL AND prescriptiondate IS NOT NULL),
g AS (SELECT *, LEAD(prescriptiondate) OVER (PARTITION BY patient_uuid, drug
                                             ORDER BY prescriptiondate) AS next_date FROM t)"""

LATE_REFILLS_SQL = f"""WITH {PARSED_CTE}, {_GAPS_CTE}
SELECT patient_uuid, drug, prescriptiondate, next_date,
       CAST(date_diff('day', prescriptiondate, next_date) AS INTEGER) AS gap_days
FROM g WHERE drug IS NOT NULL AND date_diff('day', prescriptiondate, next_date) > 30"""

REFILL_GAP_STATS_SQL = f"""WITH {PARSED_CTE}, {_GAPS_CTE}
SELECT drug, CAST(COUNT(*) AS BIGINT) AS gaps,
       AVG(date_diff('day', prescriptiondate, next_date)) AS mean_gap,
       CAST(MAX(date_diff('day', prescriptiondate, next_date)) AS INTEGER) AS max_gap
FROM g WHERE next_date IS NOT NULL GROUP BY drug"""

TREATMENT_EPISODES_SQL = f"""WITH {PARSED_CTE},
d AS (SELECT patient_uuid, drug, prescriptiondate, COUNT(*) AS fills, SUM(usage) AS usage
      FROM parsed WHERE patient_uuid IS NOT NULL AND drug IS NOT NULL
                    AND prescriptiondate IS NOT NULL
      GROUP BY patient_uuid, drug, prescriptiondate),
f AS (SELECT *, CASE WHEN LAG(prescriptiondate) OVER w IS NULL
                       OR date_diff('day', LAG(prescriptiondate) OVER w, prescriptiondate) > 30
                     THEN 1 ELSE 0 END AS new_episode
      FROM d WINDOW w AS (PARTITION BY patient_uuid, drug ORDER BY prescriptiondate)),
e AS (SELECT *, SUM(new_episode) OVER (PARTITION BY patient_uuid, drug ORDER BY prescriptiondate
                                       ROWS UNBOUNDED PRECEDING) AS episode FROM f)
SELECT patient_uuid, drug, CAST(episode AS INTEGER) AS episode,
       MIN(prescriptiondate) AS start_date, MAX(prescriptiondate) AS end_date,
       CAST(SUM(fills) AS BIGINT) AS fills, CAST(SUM(usage) AS BIGINT) AS total_usage
FROM e GROUP BY patient_uuid, drug, episode"""

ANCHORED_30_DAY_WINDOWS_SQL = f"""WITH RECURSIVE {PARSED_CTE},
days AS (SELECT DISTINCT patient_uuid, prescriptiondate AS d FROM parsed
         WHERE patient_uuid IS NOT NULL AND prescriptiondate IS NOT NULL),
w(patient_uuid, window_number, window_start) AS (
  SELECT patient_uuid, 1, MIN(d) FROM days GROUP BY patient_uuid
  UNION ALL
  SELECT w.patient_uuid, w.window_number + 1, MIN(x.d)
  FROM w JOIN days x ON x.patient_uuid = w.patient_uuid AND x.d > w.window_start + 29
  GROUP BY w.patient_uuid, w.window_number
)
SELECT w.patient_uuid, CAST(w.window_number AS INTEGER) AS window_number, w.window_start,
       CAST(COUNT(*) AS BIGINT) AS fills, CAST(SUM(r.usage) AS BIGINT) AS total_usage
FROM w JOIN parsed r ON r.patient_uuid = w.patient_uuid
  AND r.prescriptiondate BETWEEN w.window_start AND w.window_start + 29
GROUP BY w.patient_uuid, w.window_number, w.window_start"""

UNPARSABLE_DATES_SQL = r"""
SELECT * FROM prescriptions
WHERE prescriptiondate IS NOT NULL
  AND (NOT regexp_full_match(prescriptiondate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       OR try_strptime(prescriptiondate, '%d/%m/%Y') IS NULL)"""

DUPLICATE_FILLS_SQL = """
SELECT patient_uuid, drug, prescriptiondate, mg, quantity, dosage, CAST(COUNT(*) AS BIGINT) AS copies
FROM prescriptions GROUP BY ALL HAVING COUNT(*) >= 2"""

PATIENT_DRUG_SUMMARY_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, MIN(prescriptiondate) AS first_date, MAX(prescriptiondate) AS last_date,
       CAST(COUNT(*) AS BIGINT) AS fills, CAST(SUM(usage) AS BIGINT) AS total_usage
FROM parsed GROUP BY patient_uuid, drug"""

DRUG_DAILY_USAGE_SQL = f"""WITH {PARSED_CTE}
SELECT drug, prescriptiondate, CAST(COUNT(*) AS BIGINT) AS fills,
       CAST(COUNT(DISTINCT patient_uuid) AS BIGINT) AS patients,
       CAST(SUM(usage) AS BIGINT) AS total_usage
FROM parsed GROUP BY drug, prescriptiondate"""

DISTINCT_PATIENTS_PER_DRUG_MONTH_SQL = f"""WITH {PARSED_CTE}
SELECT drug, CAST(date_trunc('month', prescriptiondate) AS DATE) AS month_start,
       CAST(COUNT(DISTINCT patient_uuid) AS BIGINT) AS patients
FROM parsed
WHERE patient_uuid IS NOT NULL AND drug IS NOT NULL AND prescriptiondate IS NOT NULL
GROUP BY ALL"""

FILLS_SQL = "SELECT * FROM prescriptions"

FIRST_FILL_DATES_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, MIN(prescriptiondate) AS first_date, CAST(COUNT(*) AS BIGINT) AS fills
FROM parsed
WHERE patient_uuid IS NOT NULL AND drug IS NOT NULL AND prescriptiondate IS NOT NULL
GROUP BY patient_uuid, drug"""

DAYS_COVERED_SQL = f"""WITH {PARSED_CTE},
supplied AS (
  SELECT patient_uuid, drug, prescriptiondate,
         GREATEST(CAST(floor(quantity / dosage) AS INTEGER), 1) AS supply
  FROM parsed
  WHERE patient_uuid IS NOT NULL AND drug IS NOT NULL AND prescriptiondate IS NOT NULL
    AND quantity > 0 AND dosage > 0
),
days AS (
  SELECT DISTINCT s.patient_uuid, s.drug, CAST(d.day AS DATE) AS day
  FROM supplied s,
       LATERAL (SELECT unnest(generate_series(s.prescriptiondate,
                s.prescriptiondate + s.supply - 1, INTERVAL 1 DAY)) AS day) d
),
spans AS (
  SELECT patient_uuid, drug, CAST(COUNT(*) AS BIGINT) AS fills,
         CAST(date_diff('day', MIN(prescriptiondate), MAX(prescriptiondate + supply - 1)) + 1
              AS BIGINT) AS period_days
  FROM supplied GROUP BY patient_uuid, drug
)
SELECT s.patient_uuid, s.drug, s.fills,
       CAST(COUNT(*) AS BIGINT) AS covered_days, s.period_days,
       COUNT(*) / s.period_days AS pdc
FROM spans s JOIN days d ON d.patient_uuid = s.patient_uuid AND d.drug = s.drug
GROUP BY s.patient_uuid, s.drug, s.fills, s.period_days"""

USABLE_FILLS_SQL = f"""WITH {PARSED_CTE}
SELECT patient_uuid, drug, prescriptiondate, mg, quantity, dosage FROM parsed
WHERE prescriptiondate IS NOT NULL
UNION ALL
SELECT patient_uuid, drug, NULL, mg, quantity, dosage FROM prescriptions WHERE prescriptiondate IS NULL"""
