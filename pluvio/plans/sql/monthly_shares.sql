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
sh AS (SELECT gauge_id, avg(jan) / nullif(avg(annual), 0) AS jan, avg(feb) / nullif(avg(annual), 0) AS feb, avg(mar) / nullif(avg(annual), 0) AS mar, avg(apr) / nullif(avg(annual), 0) AS apr, avg(may) / nullif(avg(annual), 0) AS may, avg(jun) / nullif(avg(annual), 0) AS jun, avg(jul) / nullif(avg(annual), 0) AS jul, avg(aug) / nullif(avg(annual), 0) AS aug, avg(sep) / nullif(avg(annual), 0) AS sep, avg(oct) / nullif(avg(annual), 0) AS oct, avg(nov) / nullif(avg(annual), 0) AS nov, avg(dec) / nullif(avg(annual), 0) AS dec FROM ga GROUP BY gauge_id)
SELECT gauge_id, 1 AS month, jan AS share FROM sh
UNION ALL
SELECT gauge_id, 2 AS month, feb AS share FROM sh
UNION ALL
SELECT gauge_id, 3 AS month, mar AS share FROM sh
UNION ALL
SELECT gauge_id, 4 AS month, apr AS share FROM sh
UNION ALL
SELECT gauge_id, 5 AS month, may AS share FROM sh
UNION ALL
SELECT gauge_id, 6 AS month, jun AS share FROM sh
UNION ALL
SELECT gauge_id, 7 AS month, jul AS share FROM sh
UNION ALL
SELECT gauge_id, 8 AS month, aug AS share FROM sh
UNION ALL
SELECT gauge_id, 9 AS month, sep AS share FROM sh
UNION ALL
SELECT gauge_id, 10 AS month, oct AS share FROM sh
UNION ALL
SELECT gauge_id, 11 AS month, nov AS share FROM sh
UNION ALL
SELECT gauge_id, 12 AS month, dec AS share FROM sh
