"""Reference SQL (DuckDB dialect) stating what the parking reports return.

Each constant is a direct, unoptimised statement of a report -- global
windows, EXISTS, correlated forms -- over tables named ``station`` and
``parking_info``. Tests run them in DuckDB and compare with the Spark plans.
"""

ENRICHED_CTE = """
enriched AS (
  SELECT s.station_id, s.station_name, s.number_of_spaces, p.month, p.year,
         CAST(COALESCE(p.number_of_cars_parked, 0) AS INTEGER) AS number_of_cars_parked,
         CAST(COALESCE(p.percent_filled, 0) AS DOUBLE) AS percent_filled
  FROM station s JOIN parking_info p ON s.station_id = p.station_id
)"""

MONTH_LABEL = """CASE WHEN {m} IS NULL THEN NULL
     WHEN {m} BETWEEN 1 AND 12 THEN ['January','February','March','April','May','June','July',
          'August','September','October','November','December'][{m}]
     ELSE 'Invalid month number' END"""

ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

GLOBAL_RUNNING_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_name, number_of_cars_parked, year, month,
       CAST(SUM(number_of_cars_parked) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS BIGINT)
         AS cumulative_sum
FROM enriched"""

RUNNING_BY_PERIOD_SQL = f"""WITH {ENRICHED_CTE}
SELECT year, month, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars,
       CAST(SUM(SUM(number_of_cars_parked)) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST)
            AS BIGINT) AS cumulative_sum
FROM enriched GROUP BY year, month"""

BY_MONTH_NAME_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_name, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars,
       {MONTH_LABEL.format(m="month")} AS month_name
FROM enriched GROUP BY station_name, month"""

BUSIEST_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_name, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars, year, month
FROM enriched GROUP BY station_name, year, month"""

BUSIEST_TOP20_SQL = f"""WITH {ENRICHED_CTE},
g AS (SELECT station_name, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars, year, month
      FROM enriched GROUP BY station_name, year, month),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cars DESC, station_name NULLS FIRST,
                                     year NULLS FIRST, month NULLS FIRST) AS INTEGER) AS rank, *
      FROM g)
SELECT rank, station_name, total_cars, year, month FROM r WHERE rank <= 20"""

BUSIEST_MONTH_PER_STATION_SQL = f"""WITH {ENRICHED_CTE},
g AS (SELECT station_name, year, month, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars
      FROM enriched GROUP BY station_name, year, month)
SELECT station_name, year, month, total_cars FROM g
WHERE total_cars = (SELECT MAX(total_cars) FROM g g2
                    WHERE g2.station_name IS NOT DISTINCT FROM g.station_name)"""

STATION_RUNNING_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_name, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars, year, month,
       CAST(SUM(SUM(number_of_cars_parked)) OVER (PARTITION BY station_name
            ORDER BY year NULLS FIRST, month NULLS FIRST) AS BIGINT) AS cumulative_sum
FROM enriched GROUP BY station_name, year, month"""

STATION_ID_RUNNING_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_id, year, month, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars,
       CAST(SUM(SUM(number_of_cars_parked)) OVER (PARTITION BY station_id
            ORDER BY year NULLS FIRST, month NULLS FIRST) AS BIGINT) AS cumulative_sum
FROM enriched GROUP BY station_id, year, month"""

STATION_RUNNING_YEARLY_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_name, year, month, CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars,
       CAST(SUM(SUM(number_of_cars_parked)) OVER (PARTITION BY station_name, year
            ORDER BY month NULLS FIRST) AS BIGINT) AS year_to_date
FROM enriched GROUP BY station_name, year, month"""

OCCUPANCY_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_id, year, month, station_name, number_of_spaces,
       CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars,
       AVG(percent_filled) AS avg_percent_filled
FROM enriched GROUP BY station_id, year, month, station_name, number_of_spaces"""

STATIONS_WITHOUT_OBSERVATIONS_SQL = """
SELECT DISTINCT s.station_id, s.station_name, s.number_of_spaces FROM station s
WHERE NOT EXISTS (SELECT 1 FROM parking_info p WHERE p.station_id = s.station_id)"""

INVALID_PERIODS_SQL = """
SELECT station_id, year, month, number_of_cars_parked, percent_filled,
       CASE WHEN year IS NULL THEN 'null_year' WHEN month IS NULL THEN 'null_month'
            ELSE 'invalid_month' END AS reason
FROM parking_info
WHERE year IS NULL OR month IS NULL OR month < 1 OR month > 12"""

ORPHAN_OBSERVATIONS_SQL = """
SELECT p.*, CASE WHEN p.station_id IS NULL THEN 'null_station' ELSE 'unknown_station' END AS reason
FROM parking_info p
WHERE NOT EXISTS (SELECT 1 FROM station s WHERE s.station_id = p.station_id)"""

MONTH_NAME_SQL = f"SELECT month, {MONTH_LABEL.format(m='month')} AS month_name FROM parking_info"

READINGS_SQL = "SELECT * FROM parking_info"

MONTHLY_TOTALS_SQL = f"""WITH {ENRICHED_CTE}
SELECT station_id, year, month, CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(SUM(number_of_cars_parked) AS BIGINT) AS total_cars
FROM enriched GROUP BY station_id, year, month"""

LIKE_FOR_LIKE_SQL = f"""WITH {ENRICHED_CTE},
monthly AS (
  SELECT station_id, year, month, SUM(number_of_cars_parked) AS cars
  FROM enriched WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT a.year, a.month, COUNT(*) AS stations, CAST(SUM(a.cars) AS BIGINT) AS total_cars,
       CAST(SUM(b.cars) AS BIGINT) AS previous_cars,
       100.0 * (SUM(a.cars) - SUM(b.cars)) / NULLIF(SUM(b.cars), 0) AS change_percent
FROM monthly a JOIN monthly b ON a.station_id = b.station_id AND a.month = b.month AND a.year = b.year + 1
GROUP BY a.year, a.month"""
