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
mm AS (SELECT gauge_id, avg(jan) AS jan, avg(feb) AS feb, avg(mar) AS mar, avg(apr) AS apr, avg(may) AS may, avg(jun) AS jun, avg(jul) AS jul, avg(aug) AS aug, avg(sep) AS sep, avg(oct) AS oct, avg(nov) AS nov, avg(dec) AS dec FROM ga GROUP BY gauge_id),
lm AS (
SELECT gauge_id, 1 AS month, 'jan' AS month_name, jan AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 2 AS month, 'feb' AS month_name, feb AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 3 AS month, 'mar' AS month_name, mar AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 4 AS month, 'apr' AS month_name, apr AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 5 AS month, 'may' AS month_name, may AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 6 AS month, 'jun' AS month_name, jun AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 7 AS month, 'jul' AS month_name, jul AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 8 AS month, 'aug' AS month_name, aug AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 9 AS month, 'sep' AS month_name, sep AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 10 AS month, 'oct' AS month_name, oct AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 11 AS month, 'nov' AS month_name, nov AS mean_mm FROM mm
UNION ALL
SELECT gauge_id, 12 AS month, 'dec' AS month_name, dec AS mean_mm FROM mm
)
SELECT gauge_id, month, month_name, mean_mm, avg(mean_mm) OVER (PARTITION BY gauge_id) AS mean_of_months FROM lm
