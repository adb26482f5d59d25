"""The results of the jobs stated as plain SQL (DuckDB dialect).

Each constant is a complete statement over the raw tables registered as
views under their own names (``grid_readings``, ``grid_slabs``,
``region_weights``, ``city_points``, ``country_records``). They are written
the straightforward way (brute-force range joins, explicit year spines) and
serve as independent statements of what each job returns; the tests compare
the Spark jobs with them.
"""

from __future__ import annotations

# Building blocks, as common table expressions.

_DAILY_GRID = r"""
conformed AS (
  SELECT time,
         DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000.0) AS INTEGER) AS obs_date,
         round(latitude, 4) AS lat, round(longitude, 4) AS lon,
         CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m, received_at
  FROM grid_readings),
per_delivery AS (
  SELECT obs_date, lat, lon, time, received_at, max(t2m) AS t2m
  FROM conformed GROUP BY ALL),
latest AS (
  SELECT obs_date, lat, lon, time, t2m FROM per_delivery
  QUALIFY received_at = max(received_at) OVER (PARTITION BY obs_date, lat, lon, time)),
unit AS (
  SELECT coalesce((SELECT t2m FROM latest WHERE t2m IS NOT NULL
                   ORDER BY time, lat, lon LIMIT 1) > 200, false) AS kelvin),
celsius AS (
  SELECT obs_date, lat, lon,
         CASE WHEN (SELECT kelvin FROM unit)
              THEN CAST(CAST(t2m AS FLOAT) - CAST(273.15 AS FLOAT) AS DOUBLE)
              ELSE CAST(t2m AS DOUBLE) END AS v
  FROM latest),
daily AS (
  SELECT obs_date, lat, lon, avg(CASE WHEN v BETWEEN -100 AND 70 THEN v END) AS temp_c
  FROM celsius GROUP BY ALL)"""

_CITIES = r"""
cities AS (
  SELECT city_id AS row_id, label, lat, lon,
         regexp_replace(coalesce(Region_Assignee, 'Hors Region'),
                        '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS region
  FROM city_points)"""

_WEIGHTS = r"""
weights AS (
  SELECT region, round(latitude, 4) AS lat, round(longitude, 4) AS lon,
         max(weights) FILTER (WHERE NOT isnan(weights)) AS weight
  FROM region_weights GROUP BY ALL)"""

_CITY_DAILY = r"""
resolved AS (
  SELECT label, arg_min(lat, row_id) AS lat, arg_min(lon, row_id) AS lon
  FROM cities GROUP BY label),
grid_cells AS (
  SELECT lat, lon, bool_or(temp_c IS NOT NULL) AS has_value FROM daily GROUP BY ALL),
candidates AS (
  SELECT r.label, g.lat, g.lon, g.has_value,
         CASE WHEN g.lat BETWEEN r.lat - 0.25 AND r.lat + 0.25
               AND g.lon BETWEEN r.lon - 0.25 AND r.lon + 0.25 THEN 0.25 ELSE 0.8 END AS cell_h
  FROM resolved r JOIN grid_cells g
    ON g.lat BETWEEN r.lat - 0.8 AND r.lat + 0.8 AND g.lon BETWEEN r.lon - 0.8 AND r.lon + 0.8),
cells AS (
  SELECT label, lat, lon, half_width FROM (
    SELECT *, min(CASE WHEN has_value THEN cell_h END) OVER (PARTITION BY label) AS half_width
    FROM candidates) WHERE cell_h <= half_width),
city_daily AS (
  SELECT c.label, d.obs_date, avg(d.temp_c) AS temp_c
  FROM cells c JOIN daily d ON c.lat = d.lat AND c.lon = d.lon GROUP BY ALL)"""

_CITY_ANNUAL = r"""
city_by_year AS (
  SELECT label, CAST(year(obs_date) AS INTEGER) AS year, avg(temp_c) AS temp_c,
         count(*) FILTER (WHERE temp_c > 30) AS hot, count(*) FILTER (WHERE temp_c < 0) AS frost,
         count(*) FILTER (WHERE temp_c > 25) AS summer
  FROM city_daily GROUP BY ALL),
city_spine AS (
  SELECT label, CAST(unnest(generate_series(y0, y1)) AS INTEGER) AS year
  FROM (SELECT label, min(year) AS y0, max(year) AS y1 FROM city_by_year GROUP BY label)),
city_years AS (
  SELECT s.label, s.year, b.temp_c, coalesce(b.hot, 0) AS hot, coalesce(b.frost, 0) AS frost,
         coalesce(b.summer, 0) AS summer
  FROM city_spine s LEFT JOIN city_by_year b ON s.label = b.label AND s.year = b.year),
city_annual AS (SELECT label, year, temp_c FROM city_years),
city_anomaly AS (
  SELECT label, year, temp_c,
         temp_c - avg(CASE WHEN year BETWEEN 1950 AND 1980 THEN temp_c END)
                    OVER (PARTITION BY label) AS anomaly_c
  FROM city_annual)"""

_REGION_ANNUAL = r"""
mask_totals AS (SELECT region, sum(weight) AS total FROM weights GROUP BY region),
region_sums AS (
  SELECT w.region, d.obs_date,
         coalesce(sum(d.temp_c * w.weight) FILTER (WHERE d.temp_c IS NOT NULL AND w.weight IS NOT NULL), 0)
           AS num
  FROM daily d JOIN weights w ON d.lat = w.lat AND d.lon = w.lon GROUP BY ALL),
region_daily AS (
  SELECT s.region, s.obs_date, CASE WHEN t.total = 0 THEN NULL ELSE s.num / t.total END AS temp_c
  FROM region_sums s JOIN mask_totals t USING (region)),
domain_daily AS (SELECT obs_date, avg(temp_c) AS temp_c FROM daily GROUP BY obs_date),
series_daily AS (
  SELECT region AS k, obs_date, temp_c FROM region_daily
  UNION ALL SELECT '~all~' AS k, obs_date, temp_c FROM domain_daily),
series_by_year AS (
  SELECT k, CAST(year(obs_date) AS INTEGER) AS year, avg(temp_c) AS temp_c
  FROM series_daily GROUP BY ALL),
series_spine AS (
  SELECT k, CAST(unnest(generate_series(y0, y1)) AS INTEGER) AS year
  FROM (SELECT k, min(year) AS y0, max(year) AS y1 FROM series_by_year GROUP BY k)),
series_annual AS (
  SELECT s.k, s.year, b.temp_c FROM series_spine s LEFT JOIN series_by_year b USING (k, year)),
city_regions AS (SELECT DISTINCT region FROM cities),
masked_regions AS (SELECT DISTINCT region FROM region_daily),
region_annual AS (
  SELECT c.region, a.year, a.temp_c FROM city_regions c
    JOIN series_annual a ON a.k = CASE WHEN c.region IN (SELECT region FROM masked_regions)
                                       THEN c.region ELSE '~all~' END
  UNION ALL
  SELECT NULL AS region, year, temp_c FROM series_annual WHERE k = '~all~')"""

_MONTHLY = r"""
monthly AS (
  SELECT Country AS country, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS obs_date,
         CAST(year(CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
         CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS temp_c
  FROM country_records WHERE try_strptime(dt, '%Y-%m-%d') IS NOT NULL)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


_GRID = _with(_DAILY_GRID)
_CITY = _with(_DAILY_GRID, _CITIES, _CITY_DAILY)
_YEARS = _with(_DAILY_GRID, _CITIES, _CITY_DAILY, _CITY_ANNUAL)
_REGIONS = _with(_DAILY_GRID, _CITIES, _WEIGHTS, _REGION_ANNUAL)
_COUNTRY = _with(_MONTHLY)

# Ingest.

GRID_INGEST_SQL = _GRID + "SELECT obs_date, lat, lon, temp_c FROM daily"

CITY_INGEST_SQL = _with(_CITIES) + "SELECT row_id, label, lat, lon, region FROM cities"

MASK_INGEST_SQL = _with(_WEIGHTS) + "SELECT region, lat, lon, weight FROM weights"

COUNTRY_INGEST_SQL = _COUNTRY + "SELECT country, obs_date, year, temp_c FROM monthly"

_SLAB_DAILY = r"""
flat AS (
  SELECT time,
         DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000.0) AS INTEGER) AS obs_date,
         round(latitude[CAST(floor(p / len(longitude)) AS INTEGER) + 1], 4) AS lat,
         round(longitude[CAST(p % len(longitude) AS INTEGER) + 1], 4) AS lon,
         CASE WHEN isnan(Temperature_C[p + 1]) THEN NULL ELSE Temperature_C[p + 1] END AS v
  FROM (SELECT *, unnest(range(len(Temperature_C))) AS p FROM grid_slabs
        WHERE len(Temperature_C) = len(latitude) * len(longitude))),
slab_unit AS (
  SELECT coalesce((SELECT v FROM flat WHERE v IS NOT NULL ORDER BY time, lat, lon, v LIMIT 1) > 200,
                  false) AS kelvin),
daily AS (
  SELECT obs_date, lat, lon,
         avg(DISTINCT CASE WHEN (SELECT kelvin FROM slab_unit)
                           THEN CAST(CAST(v AS FLOAT) - CAST(273.15 AS FLOAT) AS DOUBLE)
                           ELSE CAST(v AS DOUBLE) END) AS temp_c
  FROM flat GROUP BY ALL)"""

SLAB_INGEST_SQL = _with(_SLAB_DAILY) + "SELECT obs_date, lat, lon, temp_c FROM daily"

# Cities.

RESOLVE_CITIES_SQL = _with(_CITIES) + """
SELECT label, arg_min(lat, row_id) AS lat, arg_min(lon, row_id) AS lon FROM cities GROUP BY label"""

CITY_CELLS_SQL = _CITY + "SELECT label, lat, lon, half_width FROM cells"

CITY_DAILY_SQL = _CITY + "SELECT label, obs_date, temp_c FROM city_daily"

CITY_ANNUAL_SQL = _YEARS + "SELECT label, year, temp_c FROM city_annual"

CITY_WARMING_STRIPES_SQL = _YEARS + """
SELECT label, year, temp_c, anomaly_c, coalesce(anomaly_c > 0, false) AS is_warm FROM city_anomaly"""

MAP_WARMING_STRIPES_SQL = _with(_SLAB_DAILY, _CITIES, _CITY_DAILY, _CITY_ANNUAL) + """
SELECT label, year, temp_c, anomaly_c, coalesce(anomaly_c > 0, false) AS is_warm FROM city_anomaly"""

ANNUAL_ANOMALY_SQL = CITY_WARMING_STRIPES_SQL

LONG_TERM_MEAN_SQL = _YEARS + "SELECT label, avg(temp_c) AS mean_c FROM city_annual GROUP BY label"

RECORD_HIGH_SQL = _CITY + """
SELECT label, record_c, record_date, CAST(year(record_date) AS INTEGER) AS record_year FROM (
  SELECT label, max(temp_c) AS record_c,
         min(obs_date) FILTER (WHERE temp_c = top) AS record_date
  FROM (SELECT *, max(temp_c) OVER (PARTITION BY label) AS top FROM city_daily
        WHERE temp_c IS NOT NULL)
  GROUP BY label)"""

HOT_DAYS_SQL = _YEARS + "SELECT label, year, hot AS n_days FROM city_years"

FROST_DAYS_SQL = _YEARS + "SELECT label, year, frost AS n_days FROM city_years"

MONTHLY_MATRIX_SQL = _CITY + """
SELECT label, CAST(year(obs_date) AS INTEGER) AS year,
""" + ",\n".join(f"       avg(temp_c) FILTER (WHERE month(obs_date) = {m}) AS m{m:02d}"
                 for m in range(1, 13)) + """
FROM city_daily GROUP BY ALL"""

MONTHLY_CLIMATOLOGY_SQL = _CITY + """
SELECT label, CAST(month(obs_date) AS INTEGER) AS month, avg(temp_c) AS temp_c
FROM city_daily GROUP BY ALL"""

SEASONAL_MEANS_SQL = _CITY + """
SELECT label, CAST(year(obs_date) AS INTEGER) AS year,
       CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'Hiver'
            WHEN month(obs_date) BETWEEN 3 AND 5 THEN 'Printemps'
            WHEN month(obs_date) BETWEEN 6 AND 8 THEN 'Ete' ELSE 'Automne' END AS season,
       avg(temp_c) AS temp_c
FROM city_daily GROUP BY ALL"""

ZOOM_ENVELOPE_SQL = _CITY + """
SELECT label,
       CASE WHEN n_ref > 0 AND n_sel > 0 THEN lo - 2 ELSE 0.0 END AS low_c,
       CASE WHEN n_ref > 0 AND n_sel > 0 THEN hi + 2 ELSE 40.0 END AS high_c
FROM (
  SELECT label,
         min(temp_c) FILTER (WHERE y = ref OR y = 2003) AS lo,
         max(temp_c) FILTER (WHERE y = ref OR y = 2003) AS hi,
         count(temp_c) FILTER (WHERE y = ref) AS n_ref,
         count(temp_c) FILTER (WHERE y = 2003) AS n_sel
  FROM (SELECT *, year(obs_date) AS y, min(year(obs_date)) OVER (PARTITION BY label) AS ref
        FROM city_daily)
  GROUP BY label)"""

WARMING_DELTA_SQL = _YEARS + """
SELECT label,
       avg(temp_c) FILTER (WHERE rn > cnt - 5) - avg(temp_c) FILTER (WHERE rn <= 5) AS delta_c
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY year) AS rn,
             count(*) OVER (PARTITION BY label) AS cnt FROM city_annual)
GROUP BY label"""

_SPAN = """
  SELECT label,
         avg(n) FILTER (WHERE year BETWEEN f AND l AND year >= l - {n_minus_1}) AS late,
         avg(n) FILTER (WHERE year BETWEEN f AND l AND year <= f + {n_minus_1}) AS early
  FROM (SELECT label, year, {col} AS n,
               min(CASE WHEN {col} > 0 THEN year END) OVER (PARTITION BY label) AS f,
               max(CASE WHEN {col} > 0 THEN year END) OVER (PARTITION BY label) AS l
        FROM city_years)
  GROUP BY label"""

RECENT_HOT_DAYS_SQL = _YEARS + """
SELECT label, CAST(trunc(late) AS INTEGER) AS n_days FROM (""" + _SPAN.format(
    n_minus_1=4, col="hot") + ")"

SUMMER_LENGTHENING_SQL = _YEARS + """
SELECT label, CAST(trunc(late - early) AS INTEGER) AS gain_days FROM (""" + _SPAN.format(
    n_minus_1=9, col="summer") + ")"

SMOOTHED_HOT_DAYS_SQL = _YEARS + """
SELECT label, year, hot AS n_days,
       CASE WHEN count(hot) OVER w = 5 THEN avg(hot) OVER w END AS smooth
FROM city_years
WINDOW w AS (PARTITION BY label ORDER BY year RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""

MONTHLY_ANOMALY_SQL = _CITY + """
SELECT label, year, month,
       s / nullif(c, 0) - sum(s) FILTER (WHERE year BETWEEN 1950 AND 1980) OVER p
                          / nullif(sum(c) FILTER (WHERE year BETWEEN 1950 AND 1980) OVER p, 0)
         AS anomaly_c
FROM (SELECT label, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
             sum(temp_c) AS s, count(temp_c) AS c
      FROM city_daily GROUP BY ALL)
WINDOW p AS (PARTITION BY label, month)"""

DAILY_ZOOM_SQL = _CITY + """
SELECT label, obs_date, temp_c FROM city_daily WHERE year(obs_date) = 2003"""

REFERENCE_YEAR_ZOOM_SQL = _CITY + """
SELECT label, obs_date, temp_c FROM city_daily
QUALIFY year(obs_date) = min(year(obs_date)) OVER (PARTITION BY label)"""

THRESHOLD_DAYS_SQL = _CITY + "SELECT label, obs_date, temp_c FROM city_daily WHERE temp_c > 30"


HOT_DAYS_THRESHOLD_SWEEP_SQL = _CITY + """,
by_year AS (
  SELECT t.threshold, d.label, CAST(year(d.obs_date) AS INTEGER) AS year,
         count(*) FILTER (WHERE d.temp_c > t.threshold) AS n
  FROM city_daily d CROSS JOIN (SELECT CAST(range AS INTEGER) AS threshold FROM range(25, 41)) t
  GROUP BY ALL),
spine AS (
  SELECT threshold, label, CAST(unnest(generate_series(y0, y1)) AS INTEGER) AS year
  FROM (SELECT threshold, label, min(year) AS y0, max(year) AS y1 FROM by_year GROUP BY ALL))
SELECT s.threshold, s.label, s.year, coalesce(b.n, 0) AS n_days
FROM spine s LEFT JOIN by_year b USING (threshold, label, year)"""

FROST_DAYS_THRESHOLD_SWEEP_SQL = HOT_DAYS_THRESHOLD_SWEEP_SQL.replace(
    "d.temp_c > t.threshold", "d.temp_c < t.threshold").replace("range(25, 41)", "range(-20, 1)")

CITY_KPIS_SQL = _YEARS + """,
rec AS (
  SELECT label, max(temp_c) AS record_c, min(obs_date) FILTER (WHERE temp_c = top) AS record_date
  FROM (SELECT *, max(temp_c) OVER (PARTITION BY label) AS top FROM city_daily
        WHERE temp_c IS NOT NULL) GROUP BY label),
summary AS (
  SELECT label, avg(temp_c) AS mean_c,
         avg(temp_c) FILTER (WHERE rn > cnt - 5) - avg(temp_c) FILTER (WHERE rn <= 5) AS delta_c
  FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY year) AS rn,
               count(*) OVER (PARTITION BY label) AS cnt FROM city_annual)
  GROUP BY label)
SELECT label, mean_c, record_c, record_date, delta_c FROM rec JOIN summary USING (label)"""

CITY_BRIEFING_SQL = _YEARS + """,
rec AS (
  SELECT label, max(temp_c) AS record_c, min(obs_date) FILTER (WHERE temp_c = top) AS record_date
  FROM (SELECT *, max(temp_c) OVER (PARTITION BY label) AS top FROM city_daily
        WHERE temp_c IS NOT NULL) GROUP BY label),
delta AS (
  SELECT label,
         avg(temp_c) FILTER (WHERE rn > cnt - 5) - avg(temp_c) FILTER (WHERE rn <= 5) AS delta_c
  FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY year) AS rn,
               count(*) OVER (PARTITION BY label) AS cnt FROM city_annual)
  GROUP BY label),
recent AS (""" + _SPAN.format(n_minus_1=4, col="hot") + """),
summer AS (""" + _SPAN.format(n_minus_1=9, col="summer") + """)
SELECT label, 'RAPPORT CLIMATIQUE : ' || upper(label) AS title, delta_c,
       CAST(trunc(recent.late) AS INTEGER) AS n_days,
       CAST(trunc(summer.late - summer.early) AS INTEGER) AS gain_days,
       record_c, CAST(year(record_date) AS INTEGER) AS record_year
FROM rec JOIN delta USING (label) LEFT JOIN recent USING (label) LEFT JOIN summer USING (label)"""

# Lists and checks.

CITIES_IN_REGION_SQL = CITY_INGEST_SQL

LIST_CITIES_SQL = _with(_CITIES) + "SELECT DISTINCT label FROM cities ORDER BY label"

LIST_REGIONS_SQL = _with(_CITIES) + "SELECT DISTINCT region FROM cities ORDER BY region"

LIST_YEARS_SQL = _GRID + """
SELECT DISTINCT CAST(year(obs_date) AS INTEGER) AS year FROM daily ORDER BY year"""

CITY_NAMESAKES_SQL = _with(_CITIES) + """
SELECT label, count(*) AS n_rows, count(DISTINCT region) AS n_regions,
       min(row_id) AS winner_row_id, arg_min(region, row_id) AS winner_region
FROM cities GROUP BY label HAVING count(*) > 1"""

GRID_CELL_COVERAGE_SQL = _GRID + """
SELECT lat, lon, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_dates,
       count(temp_c) AS n_valid, avg(temp_c) AS mean_c
FROM daily GROUP BY ALL"""

CITY_DATA_COVERAGE_SQL = _CITY + """
SELECT l.label, c.half_width, coalesce(c.n_cells, 0) AS n_cells, coalesce(d.n_dates, 0) AS n_dates,
       coalesce(d.n_null, 0) AS n_null_dates, d.first_date, d.last_date
FROM (SELECT DISTINCT label FROM cities) l
LEFT JOIN (SELECT label, max(half_width) AS half_width, count(*) AS n_cells FROM cells GROUP BY label) c
  USING (label)
LEFT JOIN (SELECT label, count(*) AS n_dates, count(*) FILTER (WHERE temp_c IS NULL) AS n_null,
                  min(obs_date) AS first_date, max(obs_date) AS last_date
           FROM city_daily GROUP BY label) d USING (label)"""

READINGS_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT source_file, time, round(latitude, 4) AS lat, round(longitude, 4) AS lon, t2m, received_at
  FROM grid_readings),
marked AS (
  SELECT *, received_at < max(received_at) OVER (PARTITION BY time, lat, lon) AS sup FROM r)
SELECT source_file, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.source_file = m.source_file))
         AS n_repeats,
       count(*) FILTER (WHERE t2m IS NULL OR isnan(t2m)) AS n_missing,
       count(*) FILTER (WHERE sup) AS n_superseded,
       count(DISTINCT (lat, lon)) AS n_cells, min(time) AS first_time, max(time) AS last_time
FROM marked m GROUP BY source_file"""

# Regions.

REGION_CELLS_SQL = _with(_DAILY_GRID, _WEIGHTS) + """
SELECT w.region, d.obs_date, d.lat, d.lon, d.temp_c, w.weight
FROM daily d JOIN weights w ON d.lat = w.lat AND d.lon = w.lon"""

REGION_DAILY_SQL = _REGIONS + "SELECT region, obs_date, temp_c FROM region_daily"

DOMAIN_DAILY_SQL = _GRID + "SELECT obs_date, avg(temp_c) AS temp_c FROM daily GROUP BY obs_date"

DOMAIN_ANNUAL_SQL = _REGIONS + "SELECT year, temp_c FROM series_annual WHERE k = '~all~'"

REGION_ANNUAL_SQL = _REGIONS + "SELECT region, year, temp_c FROM region_annual"

REGION_WARMING_STRIPES_SQL = _REGIONS + """
SELECT region, year, temp_c, anomaly_c, coalesce(anomaly_c > 0, false) AS is_warm FROM (
  SELECT region, year, temp_c,
         temp_c - avg(CASE WHEN year BETWEEN 1950 AND 1980 THEN temp_c END)
                    OVER (PARTITION BY region) AS anomaly_c
  FROM region_annual)"""

REGION_KPIS_SQL = _REGIONS + """
SELECT region, avg(temp_c) AS mean_c,
       avg(temp_c) FILTER (WHERE rn > cnt - 5) - avg(temp_c) FILTER (WHERE rn <= 5) AS delta_c
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY year) AS rn,
             count(*) OVER (PARTITION BY region) AS cnt FROM region_annual)
GROUP BY region"""

UNMASKED_REGIONS_SQL = _REGIONS + """
SELECT region, count(*) AS n_cities FROM cities
WHERE region NOT IN (SELECT region FROM masked_regions) GROUP BY region"""

LOCAL_CLIMATE_YEARLY_SQL = _with(_DAILY_GRID, _CITIES, _WEIGHTS, _CITY_DAILY, _CITY_ANNUAL,
                                 _REGION_ANNUAL) + """,
home AS (SELECT label, arg_min(region, row_id) AS region FROM cities GROUP BY label)
SELECT a.label, a.year, h.region, a.temp_c AS city_c, r.temp_c AS region_c, a.anomaly_c,
       coalesce(a.anomaly_c > 0, false) AS is_warm, y.hot AS hot_days, y.frost AS frost_days
FROM city_anomaly a JOIN city_years y USING (label, year) JOIN home h USING (label)
LEFT JOIN region_annual r ON r.region = h.region AND r.year = a.year"""

CITY_VS_REGION_SQL = _with(_DAILY_GRID, _CITIES, _WEIGHTS, _CITY_DAILY, _CITY_ANNUAL,
                           _REGION_ANNUAL) + """,
home AS (SELECT label, arg_min(region, row_id) AS region FROM cities GROUP BY label),
selection AS (SELECT label, region FROM home UNION SELECT label, NULL FROM home)
SELECT s.label, s.region, a.year, a.temp_c AS city_c, r.temp_c AS region_c
FROM selection s JOIN city_annual a USING (label)
LEFT JOIN region_annual r ON r.region IS NOT DISTINCT FROM s.region AND r.year = a.year"""

CITY_NEAREST_PAIRS_SQL = _CITY + """,
places AS (SELECT * FROM resolved WHERE label IN (SELECT label FROM cells)),
pairs AS (
  SELECT a.label AS label_a, b.label AS label_b,
         round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), 3) AS distance_km
  FROM places a JOIN places b ON a.label <> b.label)
SELECT label_a, label_b, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY label_a ORDER BY distance_km, label_b) = 1"""

CITY_MASK_REGIONS_SQL = _with(_CITIES, _WEIGHTS) + """,
covering AS (
  SELECT c.row_id, w.region FROM cities c JOIN weights w
    ON w.weight > 0 AND w.lat BETWEEN c.lat - 0.25 AND c.lat + 0.25 AND w.lon BETWEEN c.lon - 0.25 AND c.lon + 0.25
  QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY
    round(sqrt(pow(w.lat - c.lat, 2) + pow(w.lon - c.lon, 2)), 6), w.weight DESC, w.region) = 1)
SELECT c.row_id, c.label, c.region AS listed_region, m.region AS mask_region,
       coalesce(c.region = m.region, false) AS agrees
FROM cities c LEFT JOIN covering m USING (row_id)"""

CLIMATE_ANALOGUES_SQL = _CITY + """,
months AS (
  SELECT label, month(obs_date) AS month, avg(temp_c) FILTER (WHERE year(obs_date) BETWEEN 1950 AND 1980) AS past,
         avg(temp_c) FILTER (WHERE year(obs_date) BETWEEN 1995 AND 2025) AS recent
  FROM city_daily GROUP BY ALL),
gaps AS (
  SELECT r.label, p.label AS analogue, round(sqrt(avg(pow(r.recent - p.past, 2))), 4) AS gap_c
  FROM months r JOIN months p USING (month) GROUP BY ALL HAVING count(r.recent - p.past) = 12)
SELECT label, analogue, gap_c, max(CASE WHEN analogue = label THEN gap_c END) OVER (PARTITION BY label) AS own_gap_c
FROM gaps QUALIFY row_number() OVER (PARTITION BY label ORDER BY gap_c, analogue) = 1"""

# Countries (all countries, 1900-2018).

_SELECTED = "(SELECT * FROM monthly WHERE year BETWEEN 1900 AND 2018)"

LIST_COUNTRIES_SQL = _COUNTRY + "SELECT DISTINCT country FROM monthly ORDER BY country"

FILTER_COUNTRY_PERIOD_SQL = _COUNTRY + f"SELECT country, obs_date, year, temp_c FROM {_SELECTED}"

COUNTRY_ANNUAL_SQL = _COUNTRY + """
SELECT country, year, avg(temp_c) AS temp_c FROM monthly GROUP BY ALL"""

WARMING_TRAJECTORIES_SQL = _with(_DAILY_GRID, _CITIES, _WEIGHTS, _CITY_DAILY, _CITY_ANNUAL, _REGION_ANNUAL,
                                 _MONTHLY) + """,
every_year AS (
  SELECT 'city' AS level, label AS name, year, temp_c FROM city_annual
  UNION ALL SELECT 'region', region, year, temp_c FROM region_annual
  UNION ALL SELECT 'country', country, year, avg(temp_c) FROM monthly GROUP BY ALL)
SELECT level, name, year, temp_c, temp_c - avg(CASE WHEN year BETWEEN 1950 AND 1980 THEN temp_c END)
                                             OVER (PARTITION BY level, name) AS anomaly_c
FROM every_year"""

COUNTRY_COMPARISON_SQL = _COUNTRY + f"""
SELECT country, year, avg(temp_c) AS temp_c FROM {_SELECTED} GROUP BY ALL"""

_COUNTRY_ANNUAL_SELECTED = _COUNTRY + f""",
annual AS (SELECT country, year, avg(temp_c) AS temp_c FROM {_SELECTED} GROUP BY ALL),
means AS (SELECT country, avg(temp_c) AS mean_c FROM annual GROUP BY country),
trend AS (SELECT avg(temp_c) FILTER (WHERE year >= 2013) - avg(temp_c) FILTER (WHERE year <= 1905)
                 AS delta_c FROM annual),
ext AS (
  SELECT (SELECT country FROM means WHERE mean_c IS NOT NULL ORDER BY mean_c DESC, country LIMIT 1)
           AS hottest,
         (SELECT max(mean_c) FROM means) AS hottest_c,
         (SELECT country FROM means WHERE mean_c IS NOT NULL ORDER BY mean_c, country LIMIT 1)
           AS coldest,
         (SELECT min(mean_c) FROM means) AS coldest_c)
"""

COUNTRY_PERIOD_MEAN_SQL = _COUNTRY_ANNUAL_SELECTED + "SELECT country, mean_c FROM means"

COUNTRY_TREND_SQL = _COUNTRY_ANNUAL_SELECTED + "SELECT delta_c FROM trend"

COUNTRY_EXTREMES_SQL = _COUNTRY_ANNUAL_SELECTED + """
SELECT hottest, hottest_c, coldest, coldest_c FROM ext WHERE hottest IS NOT NULL"""

COUNTRY_KPIS_SQL = _COUNTRY_ANNUAL_SELECTED + """
SELECT hottest, hottest_c, coldest, coldest_c, delta_c FROM ext, trend WHERE hottest IS NOT NULL"""

COUNTRY_DATA_COVERAGE_SQL = _COUNTRY + """
SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows,
       count(*) FILTER (WHERE temp_c IS NULL) AS n_missing,
       count(*) - count(DISTINCT obs_date) AS n_repeated_months
FROM monthly GROUP BY country"""


def by_query() -> dict[str, str]:
    """Query name -> SQL, for every job stated here."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
