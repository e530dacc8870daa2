WITH eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
    FROM monthly_reports)
  WHERE rn = 1
)
SELECT gauge_id, year, month, rain_mm, CASE WHEN count(rain_mm) OVER w = 10 THEN avg(rain_mm) OVER w END AS rolling_mean
FROM eff WINDOW w AS (PARTITION BY gauge_id ORDER BY year, month ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
