WITH eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
    FROM monthly_reports)
  WHERE rn = 1
)
SELECT gauge_id, year, month, report_id, revision, reported_at, rain_mm, rainy_days, subdivision_id FROM eff
