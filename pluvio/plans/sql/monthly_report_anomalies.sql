WITH eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
    FROM monthly_reports)
  WHERE rn = 1
),
st AS (SELECT gauge_id, month, avg(rain_mm) AS m, stddev_samp(rain_mm) AS s FROM eff GROUP BY 1, 2)
SELECT * FROM (
  SELECT eff.gauge_id, eff.year, eff.month, eff.rain_mm,
    CASE WHEN eff.rain_mm < st.m - 1.5 * st.s THEN 'low' WHEN eff.rain_mm > st.m + 1.5 * st.s THEN 'high' END AS kind
  FROM eff JOIN st USING (gauge_id, month))
WHERE kind IS NOT NULL
