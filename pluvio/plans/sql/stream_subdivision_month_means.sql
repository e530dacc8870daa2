WITH eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
    FROM monthly_reports)
  WHERE rn = 1
)
SELECT g.subdivision_id, eff.year, eff.month, count(eff.rain_mm) AS n_gauges, avg(eff.rain_mm) AS mean_mm
FROM eff JOIN gauges g USING (gauge_id) GROUP BY 1, 2, 3 HAVING count(eff.rain_mm) > 0
