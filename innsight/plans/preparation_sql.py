"""Reference SQL (DuckDB dialect) stating what the preparation jobs return.

The statements run over views named after the tables (``reservations``, ``channels``,
``statuses``, ``room_types``) and are used by the test suite to check the Spark jobs.
"""

# Cleaning as a chain of CTEs; later statements append their own CTEs and final SELECT.
CLEAN_CTES = r"""
WITH parsed AS (
  SELECT *,
    coalesce(adults, alt_adults) AS c_adults,
    coalesce(minors, alt_minors) AS c_minors,
    CASE WHEN regexp_full_match(trim(booked_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN try_cast(trim(booked_on) AS TIMESTAMP) END AS c_booked_on,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN try_cast(trim(arrival) AS TIMESTAMP) END AS c_arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN try_cast(trim(departure) AS TIMESTAMP) END AS c_departure
  FROM reservations
), counted AS (
  SELECT *, c_adults + c_minors AS c_guests,
         CAST(floor(date_diff('second', c_arrival, c_departure) / 86400.0) AS INTEGER) AS c_nights
  FROM parsed
), clean AS (
  SELECT booking_id, property_id, c_booked_on AS booked_on, c_arrival AS arrival, c_departure AS departure,
         c_guests AS guests, c_adults AS adults, c_minors AS minors,
         CASE WHEN c_nights = 0 THEN 1 ELSE c_nights END AS nights,
         rooms, room_type_id, channel_id,
         CASE WHEN fare < 0 THEN 0.0 ELSE fare END AS fare,
         country_id, package_id, agency_id, status_id,
         loaded_at, alt_adults, alt_minors
  FROM counted
  WHERE (c_nights IS DISTINCT FROM 0 OR (status_id = 9 AND c_guests > 0))
    AND c_arrival <= c_departure
)"""

CLEAN_RESERVATIONS_SQL = CLEAN_CTES + """
SELECT booking_id, property_id, booked_on, arrival, departure, guests, adults, minors, nights,
       rooms, room_type_id, channel_id, fare, country_id, package_id, agency_id, status_id
FROM clean"""

ENRICHED_CTES = CLEAN_CTES + """,
enriched AS (
  SELECT c.booking_id, c.property_id, c.booked_on, c.arrival, c.departure, c.guests, c.adults,
         c.minors, c.nights, c.rooms, c.room_type_id, c.channel_id, c.fare, c.country_id,
         c.package_id, c.agency_id, c.status_id,
         ch.channel_code, ch.channel_name, st.status_code, st.status_name,
         rt.room_type_code, rt.room_type_name, rt.capacity, rt.room_class
  FROM clean c
  LEFT JOIN channels ch ON c.channel_id IS NOT DISTINCT FROM ch.channel_id
  LEFT JOIN statuses st ON c.status_id IS NOT DISTINCT FROM st.status_id
  LEFT JOIN room_types rt ON c.room_type_id IS NOT DISTINCT FROM rt.room_type_id
)"""

ENRICH_RESERVATIONS_SQL = ENRICHED_CTES + "\nSELECT * FROM enriched"

NIGHTLY_CTES = CLEAN_CTES + """,
nightly AS (
  SELECT booking_id, property_id, CAST(CAST(arrival AS DATE) + CAST(n AS INTEGER) AS DATE) AS stay_date,
         CAST(n AS INTEGER) AS night, status_id, guests, adults, minors
  FROM (SELECT *, unnest(generate_series(0, nights - 1)) AS n FROM clean WHERE nights > 0)
), totals AS (
  SELECT property_id, stay_date,
         CAST(coalesce(sum(guests), 0) AS BIGINT) AS guests,
         CAST(coalesce(sum(adults), 0) AS BIGINT) AS adults,
         CAST(coalesce(sum(minors), 0) AS BIGINT) AS minors
  FROM nightly GROUP BY property_id, stay_date
)"""

EXPAND_STAYS_SQL = NIGHTLY_CTES + "\nSELECT * FROM nightly"

NIGHTLY_GUEST_TOTALS_SQL = NIGHTLY_CTES + "\nSELECT * FROM totals"

LEVEL_SHIFT_AMOUNTS_SQL = NIGHTLY_CTES + """,
long AS (
  SELECT property_id, stay_date, 'guests' AS measure, CAST(guests AS DOUBLE) AS value FROM totals
  UNION ALL SELECT property_id, stay_date, 'adults', CAST(adults AS DOUBLE) FROM totals
  UNION ALL SELECT property_id, stay_date, 'minors', CAST(minors AS DOUBLE) FROM totals
), stats AS (
  SELECT property_id, measure,
    count(*) FILTER (WHERE stay_date >= DATE '2019-02-13' AND stay_date < DATE '2020-04-01') AS baseline_days,
    count(*) FILTER (WHERE stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01') AS dip_days,
    avg(value) FILTER (WHERE stay_date >= DATE '2019-02-13' AND stay_date < DATE '2020-04-01') AS baseline_mean,
    avg(value) FILTER (WHERE stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01') AS dip_mean
  FROM long GROUP BY property_id, measure
)
SELECT property_id, measure, baseline_days, dip_days, baseline_mean, dip_mean,
       coalesce(baseline_mean - dip_mean, 0.0) AS shift
FROM stats"""

# Gap filling and linear interpolation of one shifted (or unshifted) series; {measures} is filled in.
_OCCUPANCY_TAIL = """,
clipped AS (
  SELECT * FROM series WHERE stay_date BETWEEN DATE '2019-02-13' AND DATE '2020-12-31'
), bounds AS (
  SELECT property_id, min(stay_date) AS lo, max(stay_date) AS hi FROM clipped GROUP BY property_id
), calendar AS (
  SELECT property_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS stay_date FROM bounds
), dense AS (
  SELECT c.property_id, c.stay_date, {dense_cols}
  FROM calendar c LEFT JOIN clipped s ON c.property_id = s.property_id AND c.stay_date = s.stay_date
), nb AS (
  SELECT *, {neighbour_cols}
  FROM dense
), filled AS (
  SELECT property_id, stay_date, {fill_cols} FROM nb
)"""


def _occupancy_tail(measures: list[str]) -> str:
    dense = ", ".join(f"s.{m}" for m in measures)
    nbs = []
    fills = []
    for m in measures:
        fwd = "OVER (PARTITION BY property_id ORDER BY stay_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        bwd = "OVER (PARTITION BY property_id ORDER BY stay_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        nbs += [
            f"last_value({m} IGNORE NULLS) {fwd} AS pv_{m}",
            f"last_value(CASE WHEN {m} IS NOT NULL THEN stay_date END IGNORE NULLS) {fwd} AS pd_{m}",
            f"last_value({m} IGNORE NULLS) {bwd} AS nv_{m}",
            f"last_value(CASE WHEN {m} IS NOT NULL THEN stay_date END IGNORE NULLS) {bwd} AS nd_{m}",
        ]
        fills.append(
            f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN pv_{m} IS NULL THEN NULL "
            f"WHEN nv_{m} IS NULL OR nd_{m} = pd_{m} THEN pv_{m} "
            f"ELSE (nv_{m} - pv_{m}) / CAST(date_diff('day', pd_{m}, nd_{m}) AS DOUBLE) "
            f"* date_diff('day', pd_{m}, stay_date) + pv_{m} END AS {m}")
    return _OCCUPANCY_TAIL.format(dense_cols=dense, neighbour_cols=", ".join(nbs), fill_cols=", ".join(fills))


_SHIFTED_SERIES = """,
shiftamt AS (
  SELECT *,
    avg(CASE WHEN stay_date >= DATE '2019-02-13' AND stay_date < DATE '2020-04-01' THEN CAST(guests AS DOUBLE) END) OVER w
      - avg(CASE WHEN stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01' THEN CAST(guests AS DOUBLE) END) OVER w AS sg,
    avg(CASE WHEN stay_date >= DATE '2019-02-13' AND stay_date < DATE '2020-04-01' THEN CAST(adults AS DOUBLE) END) OVER w
      - avg(CASE WHEN stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01' THEN CAST(adults AS DOUBLE) END) OVER w AS sa,
    avg(CASE WHEN stay_date >= DATE '2019-02-13' AND stay_date < DATE '2020-04-01' THEN CAST(minors AS DOUBLE) END) OVER w
      - avg(CASE WHEN stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01' THEN CAST(minors AS DOUBLE) END) OVER w AS sm
  FROM totals WINDOW w AS (PARTITION BY property_id)
), series AS (
  SELECT property_id, stay_date,
    CASE WHEN stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01' AND sg IS NOT NULL THEN guests + sg ELSE CAST(guests AS DOUBLE) END AS guests,
    CASE WHEN stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01' AND sa IS NOT NULL THEN adults + sa ELSE CAST(adults AS DOUBLE) END AS adults,
    CASE WHEN stay_date >= DATE '2020-04-01' AND stay_date < DATE '2021-01-01' AND sm IS NOT NULL THEN minors + sm ELSE CAST(minors AS DOUBLE) END AS minors
  FROM shiftamt
)"""

OCCUPANCY_CTES = NIGHTLY_CTES + _SHIFTED_SERIES + _occupancy_tail(["guests", "adults", "minors"]) + """,
occupancy AS (
  SELECT property_id, stay_date,
         CAST(round_even(guests, 0) AS BIGINT) AS guests,
         CAST(round_even(adults, 0) AS BIGINT) AS adults,
         CAST(round_even(guests, 0) AS BIGINT) - CAST(round_even(adults, 0) AS BIGINT) AS minors
  FROM filled
)"""

DAILY_OCCUPANCY_SQL = OCCUPANCY_CTES + "\nSELECT * FROM occupancy"

DAILY_GUESTS_UNADJUSTED_SQL = NIGHTLY_CTES + """,
series AS (SELECT property_id, stay_date, CAST(guests AS DOUBLE) AS guests FROM totals)""" + _occupancy_tail(["guests"]) + """
SELECT property_id, stay_date, CAST(round_even(guests, 0) AS BIGINT) AS guests FROM filled"""

RECOVER_ZERO_GUESTS_SQL = CLEAN_CTES + """
SELECT booking_id, loaded_at,
       CASE WHEN guests = 0 THEN alt_adults + alt_minors ELSE guests END AS guests,
       adults, minors, nights
FROM clean"""

ORPHAN_DIMENSION_KEYS_SQL = CLEAN_CTES + """
SELECT 'channel' AS dimension, channel_id AS id, count(*) AS row_count FROM clean
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY channel_id
UNION ALL
SELECT 'status', status_id, count(*) FROM clean
WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM statuses WHERE status_id IS NOT NULL)
GROUP BY status_id
UNION ALL
SELECT 'room_type', room_type_id, count(*) FROM clean
WHERE room_type_id IS NOT NULL AND room_type_id NOT IN (SELECT room_type_id FROM room_types WHERE room_type_id IS NOT NULL)
GROUP BY room_type_id"""

LOAD_DIMENSIONS_SQL = """
SELECT 'channel' AS dimension, channel_id AS id, channel_code AS code, channel_name AS name FROM channels
UNION ALL SELECT 'status', status_id, status_code, status_name FROM statuses
UNION ALL SELECT 'room_type', room_type_id, room_type_code, room_type_name FROM room_types"""
