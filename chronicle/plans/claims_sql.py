"""Reference SQL (DuckDB dialect) stating what the claim reports return.

Written in the direct form -- windows over the stacked rows, correlated
subqueries and NOT EXISTS -- over tables named ``claims`` and
``claims_revision``. Tests run them in DuckDB and compare with the Spark plans.
"""

STACKED_CTE = """
stacked AS (
  SELECT claim, line, date, line_amt, fnd_cd, 1 AS revision_order, 0 AS is_revision FROM claims
  UNION ALL
  SELECT claim, line, date, line_amt, fnd_cd, revision_order, 1 AS is_revision FROM claims_revision
)"""

NEWEST_FIRST = """revision_order DESC NULLS LAST, is_revision DESC, date DESC NULLS LAST,
  line_amt DESC NULLS LAST, fnd_cd DESC NULLS LAST"""

HISTORY_SQL = f"""WITH {STACKED_CTE}
SELECT claim, line, date, line_amt, fnd_cd, CAST(revision_order AS INTEGER) AS revision_order
FROM stacked"""

VERSIONS_SQL = f"""WITH {STACKED_CTE},
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim, line ORDER BY {NEWEST_FIRST}) AS version,
             COUNT(*) OVER (PARTITION BY claim, line) AS n FROM stacked)
SELECT claim, line, date, line_amt, fnd_cd, CAST(version AS INTEGER) AS version,
       CASE WHEN version < n THEN 'Y' ELSE 'N' END AS current_version_flag
FROM v"""

VERSIONS_LATEST_SQL = f"""WITH {STACKED_CTE},
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim, line ORDER BY {NEWEST_FIRST}) AS version
      FROM stacked)
SELECT claim, line, date, line_amt, fnd_cd, CAST(version AS INTEGER) AS version,
       CASE WHEN version = 1 THEN 'Y' ELSE 'N' END AS current_version_flag
FROM v"""

VERSIONS_BY_DATE_CTE = """
by_date AS (
  SELECT claim, line, date, line_amt, fnd_cd,
         CAST(ROW_NUMBER() OVER (PARTITION BY claim, line ORDER BY date DESC NULLS LAST,
              line_amt DESC NULLS LAST, fnd_cd DESC NULLS LAST) AS INTEGER) AS version
  FROM claims
)"""

VERSIONS_BY_DATE_SQL = f"""WITH {VERSIONS_BY_DATE_CTE}
SELECT *, CASE WHEN version = 1 THEN 'Y' ELSE 'N' END AS current_version_flag FROM by_date"""

OVERLAY_CTE = """
overlay AS (
  SELECT c.claim, c.line, c.date, COALESCE(r.line_amt, c.line_amt) AS line_amt, c.fnd_cd,
         r.revision_order
  FROM claims c LEFT JOIN claims_revision r ON c.claim = r.claim AND c.line = r.line
)"""

OVERLAY_SQL = f"""WITH {OVERLAY_CTE}
SELECT *, CASE WHEN revision_order = 1 THEN 'Y' ELSE 'N' END AS version_flag FROM overlay"""

LATEST_REVISION_SQL = f"""WITH {OVERLAY_CTE},
m AS (SELECT claim, MAX(revision_order) AS mx FROM claims_revision WHERE claim IS NOT NULL
      GROUP BY claim)
SELECT o.claim, o.line, o.date, o.line_amt, o.fnd_cd, o.revision_order,
       CASE WHEN o.revision_order = m.mx THEN 'Y' ELSE 'N' END AS version_flag,
       CASE WHEN o.revision_order IS NULL THEN NULL
            ELSE CAST(ROW_NUMBER() OVER (PARTITION BY o.claim ORDER BY o.revision_order NULLS FIRST,
                      o.line DESC NULLS LAST, o.date DESC NULLS LAST, o.line_amt DESC NULLS LAST,
                      o.fnd_cd DESC NULLS LAST) AS INTEGER) END AS version
FROM overlay o JOIN m ON o.claim = m.claim"""

NEXT_VERSION_SQL = f"""WITH {VERSIONS_BY_DATE_CTE},
v AS (SELECT *, CASE WHEN version = 1 THEN 'Y' ELSE 'N' END AS flag FROM by_date)
SELECT claim, line, date, line_amt, fnd_cd,
       CAST(COALESCE((SELECT MAX(version) FROM v v2 WHERE v2.claim = v.claim), 0) + 1 AS INTEGER)
         AS version,
       CASE WHEN NOT EXISTS (SELECT 1 FROM v v3 WHERE v3.claim = v.claim AND v3.flag = 'Y')
            THEN 'Y' ELSE 'N' END AS current_version_flag
FROM v"""

_KEYED_VERSIONS_CTE = f"""{STACKED_CTE},
kv AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim, line ORDER BY {NEWEST_FIRST}) AS version,
              COUNT(*) OVER (PARTITION BY claim, line) AS n
       FROM stacked WHERE claim IS NOT NULL AND line IS NOT NULL)"""

AMOUNT_CHANGES_SQL = f"""WITH {_KEYED_VERSIONS_CTE},
p AS (SELECT *, LEAD(line_amt) OVER (PARTITION BY claim, line ORDER BY version) AS previous_amt
      FROM kv)
SELECT claim, line, CAST(version AS INTEGER) AS version, line_amt, previous_amt,
       line_amt - previous_amt AS amount_change
FROM p WHERE version < n"""

VERSIONS_VALIDITY_SQL = f"""WITH {_KEYED_VERSIONS_CTE}
SELECT claim, line, CAST(version AS INTEGER) AS version, line_amt, fnd_cd, date AS valid_from,
       LAG(date) OVER (PARTITION BY claim, line ORDER BY version) AS valid_to,
       version = 1 AS is_current
FROM kv"""

CURRENT_LINES_CTE = f"""{STACKED_CTE},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY claim, line ORDER BY {NEWEST_FIRST}) AS rn,
            ROW_NUMBER() OVER (PARTITION BY claim, line
                               ORDER BY (line_amt IS NULL), {NEWEST_FIRST}) AS arn
  FROM stacked WHERE claim IS NOT NULL AND line IS NOT NULL
),
current_lines AS (
  SELECT n.claim, n.line, n.date, a.line_amt, n.fnd_cd,
         CAST(n.revision_order AS INTEGER) AS revision_order
  FROM ranked n
  LEFT JOIN ranked a ON a.claim = n.claim AND a.line = n.line AND a.arn = 1
                    AND a.line_amt IS NOT NULL
  WHERE n.rn = 1
)"""

CURRENT_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM current_lines"

CURRENT_TOTALS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT claim, CAST(COUNT(*) AS BIGINT) AS lines, SUM(line_amt) AS total_amt, MAX(date) AS latest_date
FROM current_lines GROUP BY claim"""

MONTHLY_AMOUNTS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, fnd_cd,
       CAST(COUNT(*) AS BIGINT) AS lines, SUM(line_amt) AS total_amt
FROM current_lines GROUP BY ALL"""

DUPLICATE_BASE_LINES_SQL = """
WITH r AS (SELECT claim, line, date, line_amt, fnd_cd, COUNT(*) AS copies FROM claims
           WHERE claim IS NOT NULL AND line IS NOT NULL GROUP BY ALL)
SELECT claim, line, CAST(SUM(copies) AS BIGINT) AS base_rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM r GROUP BY claim, line HAVING SUM(copies) >= 2"""

ORPHAN_REVISIONS_SQL = """
SELECT * FROM claims_revision r
WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim = r.claim AND c.line = r.line)"""

REVISIONS_SQL = "SELECT * FROM claims_revision"

AMOUNT_HISTORY_SQL = f"""WITH {_KEYED_VERSIONS_CTE}
SELECT claim, line, CAST(version AS INTEGER) AS version, CAST(revision_order AS INTEGER) AS revision_order,
       date, line_amt,
       last_value(line_amt IGNORE NULLS) OVER (PARTITION BY claim, line ORDER BY version DESC
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS effective_amt
FROM kv"""
