WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS rn FROM monthly_reports) WHERE rn = 1),
j AS (SELECT d.*, g.gauge_id AS g_id, g.subdivision_id AS g_sub, g.opened_year, g.closed_year FROM d LEFT JOIN gauges g ON g.gauge_id = d.gauge_id),
r AS (SELECT report_id, CASE
  WHEN g_id IS NULL THEN 'unknown_gauge'
  WHEN month < 1 OR month > 12 THEN 'bad_month'
  WHEN year < opened_year OR (closed_year IS NOT NULL AND year > closed_year) THEN 'outside_service'
  WHEN subdivision_id IS NOT NULL AND subdivision_id <> g_sub THEN 'subdivision_mismatch'
  WHEN rain_mm < 0 THEN 'negative_rain'
  WHEN rainy_days < 0 OR rainy_days > day(last_day(make_date(year, month, 1))) THEN 'bad_rainy_days'
  WHEN epoch_us(reported_at) < epoch_us(make_timestamp(CAST(year + (month // 12) AS BIGINT), CAST(month % 12 + 1 AS BIGINT), 1, 0, 0, 0)) THEN 'early_report'
  END AS reason FROM j)
SELECT report_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason FROM r
