"""Reference SQL (DuckDB dialect) for the modelling jobs whose result does not depend on a fitted model."""

from innsight.plans.preparation_sql import OCCUPANCY_CTES

# Holidays of the years listed in a CTE named ``years(year)``; see the feature module for the rules.
_HOLIDAYS = """
hol AS (
  SELECT DISTINCT d AS holiday_date FROM (
    SELECT unnest([
      make_date(year, 1, 1),
      CASE WHEN year < 2006 THEN make_date(year, 2, 5)
           ELSE make_date(year, 2, 1) + CAST((8 - isodow(make_date(year, 2, 1))) % 7 AS INTEGER) END,
      CASE WHEN year < 2007 THEN make_date(year, 3, 21)
           ELSE make_date(year, 3, 1) + CAST((8 - isodow(make_date(year, 3, 1))) % 7 AS INTEGER) + 14 END,
      make_date(year, 5, 1), make_date(year, 9, 16),
      CASE WHEN year < 2006 THEN make_date(year, 11, 20)
           ELSE make_date(year, 11, 1) + CAST((8 - isodow(make_date(year, 11, 1))) % 7 AS INTEGER) + 14 END,
      make_date(year, 12, 25),
      CASE WHEN year BETWEEN 1970 AND 2018 AND (year - 1970) % 6 = 0 THEN make_date(year, 12, 1)
           WHEN year >= 2024 AND (year - 2024) % 6 = 0 THEN make_date(year, 10, 1) END
    ]) AS d FROM years
  ) WHERE d IS NOT NULL
)"""

HOLIDAY_CALENDAR_SQL = OCCUPANCY_CTES + """,
years AS (
  SELECT CAST(unnest(generate_series(year(min(stay_date)), year(max(stay_date)) + 1)) AS INTEGER) AS year FROM occupancy
),""" + _HOLIDAYS + "\nSELECT holiday_date FROM hol"


def _calendar(src: str) -> str:
    return f"""
  SELECT s.*, CAST(isodow(stay_date) - 1 AS INTEGER) AS weekday, CAST(month(stay_date) AS INTEGER) AS month,
         CAST(dayofyear(stay_date) AS INTEGER) AS day_of_year,
         CAST(CASE WHEN isodow(stay_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         sin(2 * pi() * (isodow(stay_date) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(stay_date) - 1) / 7) AS weekday_cos,
         sin(2 * pi() * month(stay_date) / 12) AS month_sin, cos(2 * pi() * month(stay_date) / 12) AS month_cos,
         CAST(CASE WHEN stay_date IN (SELECT holiday_date FROM hol) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
  FROM {src} s"""


FEATURES_CTES = OCCUPANCY_CTES + """,
years AS (
  SELECT CAST(unnest(generate_series(year(min(stay_date)), year(max(stay_date)) + 1)) AS INTEGER) AS year FROM occupancy
),""" + _HOLIDAYS + """,
features AS (""" + _calendar("occupancy") + "\n)"

TRAINING_FEATURES_SQL = FEATURES_CTES + """
SELECT property_id, stay_date, guests, adults, minors, weekday, month, day_of_year, is_weekend,
       weekday_sin, weekday_cos, month_sin, month_cos, is_holiday FROM features"""

_FEATURE_ORDER = ["guests", "adults", "minors", "weekday_sin", "weekday_cos", "month_sin", "month_cos",
                  "day_of_year", "is_weekend", "is_holiday"]

SCALER_STATS_SQL = FEATURES_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT property_id, '{f}' AS feature, {i} AS position, CAST(min({f}) AS DOUBLE) AS min_value, "
    f"CAST(max({f}) AS DOUBLE) AS max_value FROM features GROUP BY property_id"
    for i, f in enumerate(_FEATURE_ORDER))

NAIVE_FORECAST_METRICS_SQL = FEATURES_CTES + """,
numbered AS (
  SELECT property_id, stay_date, CAST(guests AS DOUBLE) AS y,
         CAST(lag(guests) OVER (PARTITION BY property_id ORDER BY stay_date) AS DOUBLE) AS p,
         row_number() OVER (PARTITION BY property_id ORDER BY stay_date) - 16 AS idx,
         count(*) OVER (PARTITION BY property_id) - 15 AS n
  FROM features
), test AS (
  SELECT * FROM numbered WHERE idx >= 0 AND idx >= n - ceil(0.2 * n)
)
SELECT property_id, count(*) AS n_windows, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM test GROUP BY property_id"""

WEEKDAY_ADULT_SHARE_SQL = OCCUPANCY_CTES + """
SELECT property_id, CAST(isodow(stay_date) - 1 AS INTEGER) AS weekday,
       avg(CAST(adults AS DOUBLE) / guests) AS adult_share
FROM occupancy WHERE guests <> 0 GROUP BY 1, 2"""

EXTEND_HORIZON_SQL = OCCUPANCY_CTES + """,
future AS (
  SELECT property_id, CAST(unnest(generate_series(max(stay_date) + 1, max(stay_date) + 30, INTERVAL 1 DAY)) AS DATE) AS stay_date,
         CAST(NULL AS BIGINT) AS guests, CAST(NULL AS BIGINT) AS adults, CAST(NULL AS BIGINT) AS minors
  FROM occupancy GROUP BY property_id
), years AS (
  SELECT DISTINCT CAST(year(stay_date) AS INTEGER) AS year FROM future
),""" + _HOLIDAYS + """,
feat AS (""" + _calendar("future") + """
)
SELECT property_id, stay_date, guests, adults, minors, weekday, month, day_of_year, is_weekend,
       weekday_sin, weekday_cos, month_sin, month_cos, is_holiday FROM feat"""

PROJECT_REVENUE_SQL = OCCUPANCY_CTES + """,
g AS (
  SELECT property_id, CAST(isodow(stay_date) - 1 AS INTEGER) AS weekday, avg(CAST(guests AS DOUBLE)) AS g
  FROM occupancy GROUP BY 1, 2
)
SELECT property_id, weekday, CAST(round_even(g, 0) AS BIGINT) AS guests,
       round_even(g * 1200.0 * 100, 0) / 100 AS revenue FROM g"""
