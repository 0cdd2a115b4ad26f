"""Reference SQL (DuckDB dialect) for the ingestion jobs."""

from innsight.plans.preparation_sql import NIGHTLY_CTES
from innsight.sources.tables import RESERVATIONS

DATE_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _ok(c: str) -> str:
    return f"(regexp_full_match(trim({c}), '{DATE_TEXT}') AND try_cast(trim({c}) AS TIMESTAMP) IS NOT NULL)"


INGEST_RESERVATION_EXTRACT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM reservations),
r AS (
  SELECT booking_id, loaded_at,
         concat_ws(',', CASE WHEN {_ok('booked_on')} THEN NULL ELSE 'booked_on' END,
                        CASE WHEN {_ok('arrival')} THEN NULL ELSE 'arrival' END,
                        CASE WHEN {_ok('departure')} THEN NULL ELSE 'departure' END) AS reason
  FROM d
)
SELECT booking_id, loaded_at, reason FROM r WHERE reason <> ''"""

# Tie-break between differing rows with equal change and load times: the greatest row.
_TIE_BREAK = ", ".join(f"{f.name} DESC NULLS LAST" for f in RESERVATIONS.fields
                       if f.name not in ("last_changed_at", "loaded_at"))

_CURRENT = f"""current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id
                                 ORDER BY last_changed_at IS NOT NULL DESC, last_changed_at DESC NULLS LAST,
                                          loaded_at DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM reservations) WHERE rn = 1
)"""

RESERVATION_UPSERT_SQL = "WITH " + _CURRENT + """
SELECT booking_id, property_id, reservation_code, booked_on, arrival, departure, guests, adults, minors, nights,
       rooms, room_type_id, channel_id, fare, country_id, package_id, agency_id, status_id, last_changed_at, loaded_at
FROM current_rows"""

CURRENT_OCCUPANCY_REFRESH_SQL = ("WITH " + _CURRENT + ",\n"
                                 + NIGHTLY_CTES.replace("\nWITH parsed AS (", "parsed AS (", 1)
                                                .replace("FROM reservations\n)", "FROM current_rows\n)", 1)
                                 + "\nSELECT * FROM totals")

BOOKING_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM reservations
  QUALIFY row_number() OVER (PARTITION BY booking_id, last_changed_at ORDER BY loaded_at DESC,
    property_id DESC, booked_on DESC NULLS LAST, arrival DESC NULLS LAST, departure DESC NULLS LAST, adults DESC NULLS LAST,
    minors DESC NULLS LAST, rooms DESC NULLS LAST, room_type_id DESC NULLS LAST, channel_id DESC NULLS LAST,
    status_id DESC NULLS LAST, alt_adults DESC NULLS LAST, alt_minors DESC NULLS LAST, fare DESC NULLS LAST) = 1)
SELECT booking_id, row_number() OVER w AS version, last_changed_at AS valid_from, lead(last_changed_at) OVER w AS valid_to,
  property_id, arrival, departure, status_id, fare
FROM versions WINDOW w AS (PARTITION BY booking_id ORDER BY last_changed_at NULLS FIRST)
"""
