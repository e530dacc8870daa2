WITH annual AS (
    SELECT DISTINCT gauge_id, year, annual FROM gauge_years WHERE annual IS NOT NULL AND NOT isnan(annual)
), ratios AS (
    SELECT gauge_id, year, annual / avg(annual) OVER (PARTITION BY gauge_id) AS ratio
    FROM annual JOIN gauges USING (gauge_id) QUALIFY avg(annual) OVER (PARTITION BY gauge_id) > 0
), points AS (
    SELECT gauge_id, radians(latitude) AS lat, radians(longitude) AS lon FROM gauges WHERE gauge_id IN (SELECT gauge_id FROM ratios)
), pairs AS (
    SELECT a.gauge_id AS asks, b.gauge_id FROM points a JOIN points b ON a.gauge_id <> b.gauge_id
    QUALIFY row_number() OVER (PARTITION BY a.gauge_id ORDER BY
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2, b.gauge_id) <= 5
), around AS (
    SELECT asks AS gauge_id, year, avg(ratio) AS around FROM pairs JOIN ratios USING (gauge_id) GROUP BY ALL
), z AS (
    SELECT gauge_id, year, count(*) OVER g AS n, row_number() OVER (PARTITION BY gauge_id ORDER BY year) AS a,
        (ratio - around - avg(ratio - around) OVER g) / nullif(stddev_samp(ratio - around) OVER g, 0) AS z
    FROM ratios JOIN around USING (gauge_id, year) WINDOW g AS (PARTITION BY gauge_id)
), splits AS (
    SELECT l.gauge_id, l.n, l.year, l.a * avg(r.z) FILTER (r.a <= l.a) ** 2 + (l.n - l.a) * avg(r.z) FILTER (r.a > l.a) ** 2 AS t
    FROM z l JOIN z r USING (gauge_id) WHERE l.n >= 20 AND l.a < l.n GROUP BY l.gauge_id, l.n, l.year, l.a
)
SELECT gauge_id, n AS n_years, t AS statistic, year AS break_year
FROM splits WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY gauge_id ORDER BY t DESC, year) = 1
