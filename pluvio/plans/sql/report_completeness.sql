WITH eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
    FROM monthly_reports)
  WHERE rn = 1
)
SELECT gauge_id, year, count(rain_mm) AS months_reported, count(rain_mm) = 12 AS complete,
  CASE WHEN count(rain_mm) = 12 THEN sum(rain_mm) END AS total_mm
FROM eff GROUP BY gauge_id, year
