"""Reference SQL (DuckDB dialect) stating what the exact profiling jobs return.

Statements over many columns are generated from the column lists, one UNION ALL branch per column.
"""

from innsight.plans.ingestion_sql import DATE_TEXT
from innsight.sources.tables import MEASURES, RESERVATIONS, TEXT_COLUMNS

SHAPE_MEASURES = ["guests", "adults", "minors", "nights", "rooms", "fare",
                  "alt_guests", "alt_adults", "alt_minors", "alt_nights", "alt_rooms", "alt_fare"]


def _union(template: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in cols)


DESCRIBE_NUMERIC_SQL = _union(
    "SELECT '{c}' AS column_name, count({c}) AS value_count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    "CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    "quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM reservations", MEASURES)

DESCRIBE_CATEGORICAL_SQL = _union(
    "SELECT '{c}' AS column_name, (SELECT count({c}) FROM reservations) AS value_count, "
    "(SELECT count(DISTINCT {c}) FROM reservations) AS distinct_count, "
    "(SELECT {c} FROM reservations WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, encode({c}) LIMIT 1) AS top, "
    "(SELECT count(*) FROM reservations WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, encode({c}) LIMIT 1) AS freq",
    TEXT_COLUMNS)

COLUMN_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) - count({f.name}) AS nulls FROM reservations"
    for i, f in enumerate(RESERVATIONS.fields))

COMPLETENESS_SQL = f"""
WITH ov AS ({COLUMN_OVERVIEW_SQL})
SELECT max(non_null + nulls) AS row_count, CAST(count(*) AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE nulls = 0) AS INTEGER) AS complete_columns,
       CAST(count(*) FILTER (WHERE nulls > 0) AS INTEGER) AS incomplete_columns
FROM ov"""

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM reservations) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations)) AS distinct_rows,
       (SELECT count(*) FROM reservations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations)) AS duplicates"""

TOP_VALUES_SQL = "WITH counts AS (\n" + _union(
    "SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM reservations GROUP BY {c}",
    TEXT_COLUMNS[:12]) + """
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, encode(value) NULLS LAST) AS INTEGER) AS rank
  FROM counts
)
SELECT column_name, rank, value, row_count FROM ranked WHERE rank <= 20"""

_LONG = "WITH long AS (\n" + _union(
    "SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM reservations", SHAPE_MEASURES) + "\n)"

_FENCES = _LONG + """,
q AS (
  SELECT column_name, count(*) AS rows_all, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY column_name
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
)"""

IQR_OUTLIERS_SQL = _FENCES + """
SELECT f.column_name, q1, q3, lower, upper,
       count(*) FILTER (WHERE l.value < lower OR l.value > upper) AS outliers,
       100.0 * count(*) FILTER (WHERE l.value < lower OR l.value > upper) / rows_all AS pct_outliers
FROM f JOIN long l USING (column_name)
GROUP BY f.column_name, q1, q3, lower, upper, rows_all"""

BOX_STATS_SQL = _FENCES + """,
w AS (
  SELECT f.column_name, q1, median, q3,
         min(l.value) FILTER (WHERE l.value >= lower AND l.value <= upper) AS lower_whisker,
         max(l.value) FILTER (WHERE l.value >= lower AND l.value <= upper) AS upper_whisker
  FROM f JOIN long l USING (column_name) GROUP BY f.column_name, q1, median, q3
)
SELECT w.column_name, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE l.value < lower_whisker OR l.value > upper_whisker) AS outliers
FROM w JOIN long l USING (column_name)
GROUP BY w.column_name, q1, median, q3, lower_whisker, upper_whisker"""

MOMENTS_SQL = _LONG + """
SELECT column_name, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew,
       CASE WHEN count(value) < 4 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE kurtosis(value) END AS kurtosis,
       100.0 * (count(*) - count(value)) / count(*) AS pct_null
FROM long GROUP BY column_name"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
    f"AND regr_syy({y}, {x}) > 0 THEN {'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END AS corr "
    f"FROM reservations" for x in MEASURES for y in MEASURES)

NEGATIVE_COUNTS_SQL = "SELECT * FROM (\n" + _union(
    "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS negatives FROM reservations", MEASURES
) + "\n) WHERE negatives > 0"


def _parsed(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{DATE_TEXT}') "
            f"THEN try_cast(trim({c}) AS TIMESTAMP) END)")


RULE_VIOLATIONS_SQL = f"""
SELECT 'counts_exceed_total' AS rule,
       count(*) FILTER (WHERE adults IS NOT NULL AND minors IS NOT NULL AND guests IS NOT NULL) AS checked,
       count(*) FILTER (WHERE adults + minors > guests) AS violations FROM reservations
UNION ALL
SELECT 'alt_counts_exceed_total',
       count(*) FILTER (WHERE alt_adults IS NOT NULL AND alt_minors IS NOT NULL AND alt_guests IS NOT NULL),
       count(*) FILTER (WHERE alt_adults + alt_minors > alt_guests) FROM reservations
UNION ALL
SELECT 'arrival_not_before_departure',
       count(*) FILTER (WHERE {_parsed('arrival')} IS NOT NULL AND {_parsed('departure')} IS NOT NULL),
       count(*) FILTER (WHERE {_parsed('arrival')} >= {_parsed('departure')}) FROM reservations"""

QUALITY_CHECKS_SQL = f"""
SELECT 'duplicate_rows' AS check_name,
       (SELECT count(*) FROM reservations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations)) AS failing
UNION ALL SELECT 'unreadable_dates', count(*) FILTER (WHERE {_parsed('booked_on')} IS NULL OR {_parsed('arrival')} IS NULL OR {_parsed('departure')} IS NULL) FROM reservations
UNION ALL SELECT 'reversed_dates', count(*) FILTER (WHERE {_parsed('arrival')} > {_parsed('departure')}) FROM reservations
UNION ALL SELECT 'negative_fare', count(*) FILTER (WHERE fare < 0) FROM reservations
UNION ALL SELECT 'missing_adults', count(*) FILTER (WHERE adults IS NULL AND alt_adults IS NULL) FROM reservations
UNION ALL SELECT 'orphan_channel', count(*) FILTER (WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)) FROM reservations
UNION ALL SELECT 'orphan_status', count(*) FILTER (WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM statuses WHERE status_id IS NOT NULL)) FROM reservations
UNION ALL SELECT 'orphan_room_type', count(*) FILTER (WHERE room_type_id IS NOT NULL AND room_type_id NOT IN (SELECT room_type_id FROM room_types WHERE room_type_id IS NOT NULL)) FROM reservations
UNION ALL SELECT 'repeated_dimension_key', CAST(
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM channels GROUP BY channel_id HAVING count(*) > 1))
  + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM statuses GROUP BY status_id HAVING count(*) > 1))
  + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM room_types GROUP BY room_type_id HAVING count(*) > 1)) AS BIGINT)"""
