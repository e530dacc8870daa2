WITH ga AS (
  SELECT DISTINCT gauge_id, subdivision, year,
    CASE WHEN isnan(jan) THEN NULL ELSE jan END AS jan,
    CASE WHEN isnan(feb) THEN NULL ELSE feb END AS feb,
    CASE WHEN isnan(mar) THEN NULL ELSE mar END AS mar,
    CASE WHEN isnan(apr) THEN NULL ELSE apr END AS apr,
    CASE WHEN isnan(may) THEN NULL ELSE may END AS may,
    CASE WHEN isnan(jun) THEN NULL ELSE jun END AS jun,
    CASE WHEN isnan(jul) THEN NULL ELSE jul END AS jul,
    CASE WHEN isnan(aug) THEN NULL ELSE aug END AS aug,
    CASE WHEN isnan(sep) THEN NULL ELSE sep END AS sep,
    CASE WHEN isnan(oct) THEN NULL ELSE oct END AS oct,
    CASE WHEN isnan(nov) THEN NULL ELSE nov END AS nov,
    CASE WHEN isnan(dec) THEN NULL ELSE dec END AS dec,
    CASE WHEN isnan(annual) THEN NULL ELSE annual END AS annual,
    CASE WHEN isnan(jan_feb) THEN NULL ELSE jan_feb END AS jan_feb,
    CASE WHEN isnan(mar_may) THEN NULL ELSE mar_may END AS mar_may,
    CASE WHEN isnan(jun_sep) THEN NULL ELSE jun_sep END AS jun_sep,
    CASE WHEN isnan(oct_dec) THEN NULL ELSE oct_dec END AS oct_dec
  FROM gauge_years
),
eff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gauge_id, year, month ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
    FROM monthly_reports)
  WHERE rn = 1
),
am AS (
SELECT gauge_id, year, 1 AS month, jan AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 2 AS month, feb AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 3 AS month, mar AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 4 AS month, apr AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 5 AS month, may AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 6 AS month, jun AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 7 AS month, jul AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 8 AS month, aug AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 9 AS month, sep AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 10 AS month, oct AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 11 AS month, nov AS archive_mm FROM ga
UNION ALL
SELECT gauge_id, year, 12 AS month, dec AS archive_mm FROM ga
)
SELECT am.gauge_id, am.year, am.month, am.archive_mm, eff.rain_mm AS report_mm, eff.rain_mm - am.archive_mm AS diff
FROM am JOIN eff USING (gauge_id, year, month) WHERE am.archive_mm IS NOT NULL AND eff.rain_mm IS NOT NULL
