WITH effective AS (
    SELECT gauge_id, year, month, rain_mm FROM monthly_reports
    QUALIFY row_number() OVER (PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) = 1
), seasons AS (
    SELECT * FROM (VALUES ('jan_feb', 1, 2), ('mar_may', 3, 5), ('jun_sep', 6, 9), ('oct_dec', 10, 12)) s(season, a, b)
), totals AS (
    SELECT gauge_id, year, season, sum(rain_mm) AS total FROM effective JOIN seasons ON month BETWEEN a AND b
    GROUP BY gauge_id, year, season, a, b HAVING count(rain_mm) = b - a + 1
), supplied AS (
    UNPIVOT (SELECT DISTINCT gauge_id, year, jan_feb, mar_may, jun_sep, oct_dec FROM gauge_years)
    ON jan_feb, mar_may, jun_sep, oct_dec INTO NAME season VALUE mm
), normals AS (
    SELECT gauge_id, season, avg(mm) AS normal FROM supplied WHERE NOT isnan(mm) GROUP BY ALL
)
SELECT subdivision_id, year, season, count(*) AS n_gauges, avg(total) AS actual_mm, avg(normal) AS normal_mm,
    100 * (avg(total) - avg(normal)) / nullif(avg(normal), 0) AS departure_pct
FROM totals JOIN normals USING (gauge_id, season) JOIN gauges USING (gauge_id)
GROUP BY subdivision_id, year, season
