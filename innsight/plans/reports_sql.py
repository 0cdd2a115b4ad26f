"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from innsight.plans.preparation_sql import CLEAN_CTES, ENRICHED_CTES

SELECTED_CTES = ENRICHED_CTES + """,
selected AS (
  SELECT * FROM enriched
  WHERE channel_name IS NOT NULL AND status_name IS NOT NULL AND room_type_name IS NOT NULL
)"""

FILTER_RESERVATIONS_SQL = ENRICHED_CTES + """
SELECT booking_id, property_id, arrival, channel_name, status_name, room_type_name, fare
FROM enriched
WHERE arrival BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
  AND channel_name IN ('DIRECTO', 'PORTAL WEB')
  AND status_name IS NOT NULL AND room_type_name IS NOT NULL"""

EXPORT_FILTERED_CSV_SQL = FILTER_RESERVATIONS_SQL

BOOKINGS_BY_CHANNEL_SQL = ENRICHED_CTES + """
SELECT channel_name, count(booking_id) AS bookings,
       count(booking_id) / sum(count(booking_id)) OVER () AS share
FROM enriched WHERE channel_name IS NOT NULL GROUP BY channel_name"""

REVENUE_BY_CHANNEL_SQL = ENRICHED_CTES + """
SELECT channel_name, coalesce(sum(fare), 0.0) AS revenue
FROM enriched WHERE channel_name IS NOT NULL GROUP BY channel_name"""

CHANNEL_SUMMARY_SQL = ENRICHED_CTES + """
SELECT channel_name, count(booking_id) AS bookings, coalesce(sum(fare), 0.0) AS revenue,
       avg(nights) AS mean_nights, avg(guests) AS mean_guests
FROM enriched WHERE channel_name IS NOT NULL GROUP BY channel_name"""

TOP_CHANNEL_TREND_SQL = ENRICHED_CTES + """,
top AS (
  SELECT channel_name FROM enriched WHERE channel_name IS NOT NULL
  GROUP BY channel_name ORDER BY count(booking_id) DESC, channel_name LIMIT 5
)
SELECT CAST(booked_on AS DATE) AS booked_date, channel_name, count(booking_id) AS bookings
FROM enriched WHERE channel_name IN (SELECT channel_name FROM top) AND booking_id IS NOT NULL
  AND booked_on IS NOT NULL
GROUP BY 1, 2"""

EXECUTIVE_KPIS_SQL = SELECTED_CTES + """
SELECT count(DISTINCT booking_id) AS unique_bookings, coalesce(sum(fare), 0.0) AS revenue,
       avg(nights) AS mean_nights, CAST(round_even(avg(guests), 0) AS BIGINT) AS mean_guests,
       CAST(sum(guests) AS DOUBLE) / nullif(sum(rooms), 0) AS guests_per_room
FROM selected"""

CANCELLATION_RATE_SQL = SELECTED_CTES + """
SELECT count(*) AS row_count, count(*) FILTER (WHERE status_name = 'RESERVACION CANCELADA') AS cancelled,
       coalesce(100.0 * count(*) FILTER (WHERE status_name = 'RESERVACION CANCELADA') / nullif(count(*), 0), 0.0) AS pct_cancelled
FROM selected"""

BOOKINGS_BY_DATE_SQL = SELECTED_CTES + """
SELECT CAST(booked_on AS DATE) AS booked_date, count(booking_id) AS bookings
FROM selected WHERE booked_on IS NOT NULL GROUP BY 1"""

NIGHTS_BY_ROOM_TYPE_SQL = SELECTED_CTES + """
SELECT room_type_name, avg(nights) AS mean_nights FROM selected
GROUP BY room_type_name ORDER BY mean_nights DESC NULLS LAST, room_type_name LIMIT 20"""

REVENUE_BY_ROOM_TYPE_SQL = SELECTED_CTES + """
SELECT room_type_name, coalesce(sum(fare), 0.0) AS revenue FROM selected GROUP BY room_type_name"""

STAY_LENGTH_HISTOGRAM_SQL = SELECTED_CTES + """
SELECT CAST(CASE WHEN nights <= 10 THEN nights ELSE 11 END AS INTEGER) AS bucket, count(*) AS stays
FROM selected WHERE nights IS NOT NULL GROUP BY 1"""

GUEST_COMPOSITION_SQL = SELECTED_CTES + """
SELECT 'adults' AS kind, CAST(coalesce(sum(adults), 0) AS BIGINT) AS persons FROM selected
UNION ALL SELECT 'minors', CAST(coalesce(sum(minors), 0) AS BIGINT) FROM selected"""

BOOKINGS_BY_COUNTRY_SQL = SELECTED_CTES + """,
names(country_id, country) AS (VALUES (157, 'México'), (0, 'Sin definir'), (38, 'Canadá'), (232, 'Estados Unidos'))
SELECT s.country_id, n.country, count(s.booking_id) AS bookings,
       count(s.booking_id) / sum(count(s.booking_id)) OVER () AS share
FROM selected s JOIN names n ON s.country_id = n.country_id
GROUP BY s.country_id, n.country"""

EXECUTIVE_KPIS_BY_PROPERTY_SQL = SELECTED_CTES + """
SELECT property_id, count(DISTINCT booking_id) AS unique_bookings, coalesce(sum(fare), 0.0) AS revenue,
       avg(nights) AS mean_nights, CAST(round_even(avg(guests), 0) AS BIGINT) AS mean_guests,
       CAST(sum(guests) AS DOUBLE) / nullif(sum(rooms), 0) AS guests_per_room,
       100.0 * count(*) FILTER (WHERE status_name = 'RESERVACION CANCELADA') / count(*) AS pct_cancelled
FROM selected GROUP BY property_id"""

DATE_BOUNDS_SQL = CLEAN_CTES + """
SELECT 'booked_on' AS column_name, min(booked_on) AS min_value, max(booked_on) AS max_value FROM clean
UNION ALL SELECT 'arrival', min(arrival), max(arrival) FROM clean
UNION ALL SELECT 'departure', min(departure), max(departure) FROM clean
UNION ALL SELECT 'all', least(min(booked_on), min(arrival), min(departure)),
                 greatest(max(booked_on), max(arrival), max(departure)) FROM clean"""

FACET_VALUES_SQL = ENRICHED_CTES + """,
vals AS (
  SELECT DISTINCT 'channel_name' AS facet, channel_name AS value FROM enriched WHERE channel_name IS NOT NULL
  UNION SELECT DISTINCT 'status_name', status_name FROM enriched WHERE status_name IS NOT NULL
  UNION SELECT DISTINCT 'room_type_name', room_type_name FROM enriched WHERE room_type_name IS NOT NULL
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY encode(value)) AS INTEGER) AS position
FROM vals"""

RESERVATION_PREVIEW_SQL = """
WITH ordered AS (
  SELECT booking_id, last_changed_at, loaded_at,
         row_number() OVER (ORDER BY booking_id NULLS LAST, last_changed_at NULLS LAST, loaded_at NULLS LAST) AS position,
         count(*) OVER () AS total
  FROM reservations
)
SELECT 'head' AS side, position, booking_id, last_changed_at, loaded_at FROM ordered WHERE position <= 5
UNION ALL
SELECT 'tail', position, booking_id, last_changed_at, loaded_at FROM ordered WHERE position > total - 5"""

LOAD_REPORT_TABLE_SQL = ENRICHED_CTES + """
SELECT CAST(booking_id AS VARCHAR) AS booking_id, property_id, CAST(room_type_id AS VARCHAR) AS room_type_id,
       CAST(channel_id AS VARCHAR) AS channel_id, CAST(country_id AS VARCHAR) AS country_id,
       CAST(package_id AS VARCHAR) AS package_id, CAST(agency_id AS VARCHAR) AS agency_id, status_id, fare
FROM enriched"""

KEY_MAPPING_SQL = ENRICHED_CTES + """
SELECT DISTINCT channel_id, channel_name FROM enriched"""

DEPENDENCY_VIOLATIONS_SQL = ENRICHED_CTES + """,
pairs AS (
  SELECT channel_id, channel_name, count(*) AS row_count FROM enriched
  WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM pairs WHERE channel_id IN (SELECT channel_id FROM pairs GROUP BY channel_id HAVING count(*) > 1)"""

TOP_KEY_PAIRS_SQL = ENRICHED_CTES + """,
pairs AS (SELECT channel_id, channel_name, count(*) AS row_count FROM enriched GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, channel_id NULLS LAST, channel_name NULLS LAST) AS INTEGER) AS rank,
       channel_id, channel_name, row_count
FROM pairs ORDER BY row_count DESC, channel_id NULLS LAST, channel_name NULLS LAST LIMIT 10"""

