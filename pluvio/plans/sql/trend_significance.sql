WITH annual AS (
    SELECT DISTINCT gauge_id, year, annual AS x FROM gauge_years WHERE annual IS NOT NULL AND NOT isnan(annual)
), sizes AS (
    SELECT gauge_id, count(*) AS n FROM annual GROUP BY gauge_id HAVING count(*) >= 10
), ties AS (
    SELECT gauge_id, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM (SELECT gauge_id, x, count(*) AS t FROM annual GROUP BY gauge_id, x) GROUP BY gauge_id
), pairs AS (
    SELECT gauge_id, sum(sign(b.x - a.x)) AS s, median((b.x - a.x) / (b.year - a.year)) AS slope
    FROM annual a JOIN annual b USING (gauge_id) WHERE a.year < b.year GROUP BY gauge_id
), z AS (
    SELECT gauge_id, n, s, slope, abs(s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18) AS z
    FROM sizes JOIN ties USING (gauge_id) JOIN pairs USING (gauge_id)
), p AS (
    -- The upper tail of the normal distribution, by Simpson's rule on 400 steps up to 12.
    SELECT gauge_id, n, s, slope, CASE WHEN s = 0 THEN 1.0 ELSE least(1.0, 2 * (
        SELECT sum(CASE WHEN i IN (0, 400) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END * exp(-((z + i * (12 - z) / 400) ** 2) / 2))
            * (12 - z) / 1200 / sqrt(2 * pi()) FROM range(401) r(i))) END AS p
    FROM z
), q AS (
    SELECT *, min(count_all * p / rank_p) OVER (ORDER BY p RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q
    FROM (SELECT *, count(*) OVER () AS count_all, count(*) OVER (ORDER BY p RANGE UNBOUNDED PRECEDING) AS rank_p FROM p)
)
SELECT gauge_id, n AS n_years, slope, p AS p_value, greatest(p, q) AS q_value,
    CASE WHEN q > 0.05 OR s = 0 THEN 'none' WHEN s > 0 THEN 'rising' ELSE 'falling' END AS trend
FROM q
