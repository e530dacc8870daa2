WITH d AS (SELECT DISTINCT report_id, channel, year, month, reported_at FROM monthly_reports)
SELECT lower(trim(channel)) AS channel, CAST(date_trunc('month', CAST(timezone('UTC', reported_at) AS DATE)) AS DATE) AS receipt_month,
  count(*) AS n_reports, count(*) FILTER (WHERE epoch_us(reported_at) - epoch_us(make_timestamp(CAST(year + (month // 12) AS BIGINT), CAST(month % 12 + 1 AS BIGINT), 1, 0, 0, 0)) > 30 * 86400000000) AS n_late
FROM d GROUP BY 1, 2
