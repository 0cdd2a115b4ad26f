"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from innsight.plans.preparation_sql import NIGHTLY_CTES

STREAMING_RESERVATION_INGEST_SQL = """
SELECT booking_id, last_changed_at, loaded_at, rows_landed
FROM (SELECT *, count(*) AS rows_landed FROM reservations GROUP BY ALL)"""

STREAMING_PROPERTY_OCCUPANCY_SQL = (NIGHTLY_CTES.replace("FROM reservations\n)", "FROM (SELECT DISTINCT * FROM reservations)\n)", 1)
                                    + "\nSELECT * FROM totals")

STREAMING_DAILY_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM reservations),
counted AS (
  SELECT property_id, CAST(last_changed_at AS DATE) AS change_date, status_id FROM d
  WHERE loaded_at < CAST(CAST(last_changed_at AS DATE) + 3 AS TIMESTAMP)
)
SELECT property_id, change_date, count(*) AS changes,
       count(*) FILTER (WHERE status_id IN (SELECT status_id FROM statuses WHERE status_name = 'RESERVACION CANCELADA')) AS cancellations
FROM counted GROUP BY property_id, change_date"""
