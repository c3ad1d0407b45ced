"""DuckDB reference SQL for the temperature queries, run against the same input tables."""

_IS_VALID_READING = "(obs_year IS NOT NULL AND obs_month BETWEEN 1 AND 12 AND isfinite(temperature) AND isfinite(quality))"
_PASSES_QUALITY_CHECK = f"({_IS_VALID_READING} AND quality >= 0.25)"

GOOD_READINGS = f"SELECT station_id, obs_year AS year, obs_month AS month, temperature FROM readings WHERE {_PASSES_QUALITY_CHECK}"

ARCHIVE_MONTHLY_AVERAGES = r"""
WITH parsed AS (
    SELECT try_cast(fields[1] AS INTEGER) AS year, try_cast(fields[2] AS INTEGER) AS month,
           try_cast(fields[3] AS DOUBLE) AS temperature, try_cast(fields[4] AS DOUBLE) AS quality
    FROM (
        SELECT string_split(line_text, chr(9)) AS fields FROM reading_lines
        WHERE regexp_full_match(line_text, '([+-]?\d+\t){2}[+-]?\d+(\.\d+)?\t[+-]?\d+(\.\d+)?(\t[^\r\n]*)?')
    )
)
SELECT year, month, avg(temperature) AS average
FROM parsed WHERE year IS NOT NULL AND month IS NOT NULL AND quality >= 0.25 GROUP BY ALL"""

READINGS_MEETING_MIN_QUALITY = (
    "SELECT * FROM readings WHERE quality >= 0.25 AND NOT isnan(quality)"
)

MONTHLY_AVERAGES = f"SELECT year, month, avg(temperature) AS average FROM ({GOOD_READINGS}) GROUP BY ALL"

STATION_QUALITY = f"""
SELECT station_id, count(*) AS readings,
       count(*) FILTER ({_PASSES_QUALITY_CHECK}) AS passed,
       count(*) FILTER ({_IS_VALID_READING} AND quality < 0.25) AS below_floor,
       count(*) - passed - below_floor AS unusable,
       passed / count(*) AS pass_share
FROM readings GROUP BY station_id"""

AVERAGES_BY_QUALITY_THRESHOLD = f"""
SELECT floor_pct, obs_year AS year, obs_month AS month, count(*) AS readings, avg(temperature) AS average
FROM readings JOIN (VALUES (0), (25), (50), (75)) floors(floor_pct) ON quality >= floor_pct / 100
WHERE {_IS_VALID_READING} GROUP BY ALL"""

STATION_ROLLUP = f"""
SELECT ['station_year', 'station', 'year', 'all'][grouping(station_id, year) + 1] AS level, station_id, year,
       count(*) AS readings, avg(temperature) AS average, min(temperature) AS minimum, max(temperature) AS maximum
FROM ({GOOD_READINGS}) GROUP BY CUBE (station_id, year) HAVING count(*) > 0"""

MONTHLY_ANOMALIES = f"""
WITH good AS ({GOOD_READINGS})
SELECT station_id, year, month, average, normal, average - normal AS anomaly
FROM (SELECT station_id, year, month, avg(temperature) AS average FROM good GROUP BY ALL)
JOIN (SELECT station_id, month, avg(temperature) AS normal FROM good GROUP BY ALL) USING (station_id, month)"""

ROLLING_ANNUAL_AVERAGES = f"""
WITH good AS (SELECT *, year::BIGINT * 12 + month AS serial FROM ({GOOD_READINGS}))
SELECT ending.station_id, ending.year, ending.month, count(DISTINCT good.serial)::INTEGER AS months_covered,
       count(*) AS readings, avg(temperature) AS average
FROM (SELECT DISTINCT station_id, year, month, serial FROM good) ending
JOIN good ON good.station_id = ending.station_id AND good.serial BETWEEN ending.serial - 11 AND ending.serial
GROUP BY ALL"""

STATION_TRENDS = f"""
WITH points AS (SELECT station_id, year, month, avg(temperature) AS mean FROM ({GOOD_READINGS}) GROUP BY ALL),
centred AS (
    SELECT station_id, year - avg(year) OVER season AS x, mean - avg(mean) OVER season AS y
    FROM points WINDOW season AS (PARTITION BY station_id, month)
)
SELECT station_id, count(*) AS months, 10 * sum(x * y) / nullif(sum(x * x), 0) AS degrees_per_decade
FROM centred GROUP BY station_id"""

AVERAGES_OF_LATEST_VERSIONS = f"""
WITH latest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY reading_id
        ORDER BY received_at DESC, batch_no DESC, quality DESC NULLS LAST, temperature DESC NULLS LAST,
                 obs_year DESC NULLS LAST, obs_month DESC NULLS LAST
    ) = 1
)
SELECT obs_year AS year, obs_month AS month, count(*) AS readings, avg(temperature) AS average
FROM latest WHERE {_PASSES_QUALITY_CHECK} GROUP BY ALL"""

AVERAGES_WITH_LATE_READINGS = f"""
SELECT obs_year AS year, obs_month AS month, count(*) AS readings, avg(temperature) AS average,
       count(*) FILTER ((year(received_at), month(received_at)) > (obs_year, obs_month)) AS late_readings
FROM readings WHERE {_PASSES_QUALITY_CHECK} GROUP BY obs_year, obs_month"""

GAP_FILLED_STATION_SERIES = f"""
WITH good AS ({GOOD_READINGS}),
normals AS (SELECT station_id, month, avg(temperature) AS normal FROM good GROUP BY ALL),
observed AS (
    SELECT station_id, year::BIGINT * 12 + month - 1 AS n, count(*) AS readings, avg(temperature) AS mean,
           avg(temperature) - any_value(normal) AS anomaly
    FROM good JOIN normals USING (station_id, month) GROUP BY station_id, n
),
months AS (
    SELECT station_id, n, floor(n / 12)::INTEGER AS year, (n - 12 * floor(n / 12) + 1)::INTEGER AS month
    FROM (SELECT station_id, unnest(generate_series(min(n), max(n))) AS n FROM observed GROUP BY station_id)
)
SELECT m.station_id, m.year, m.month, if(a.n = m.n, a.readings, 0) AS readings,
       if(a.n = m.n, a.mean, normal + a.anomaly + (b.anomaly - a.anomaly) * (m.n - a.n) / (b.n - a.n)) AS temperature
FROM months m
ASOF JOIN observed a ON a.station_id = m.station_id AND m.n >= a.n
ASOF JOIN observed b ON b.station_id = m.station_id AND m.n <= b.n
LEFT JOIN normals ON normals.station_id = m.station_id AND normals.month = m.month"""
