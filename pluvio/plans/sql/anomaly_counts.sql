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
st AS (SELECT gauge_id, avg(annual) AS m, stddev_samp(annual) AS s FROM ga GROUP BY gauge_id),
fl AS (
  SELECT ga.gauge_id, ga.year, ga.annual,
    CASE WHEN ga.annual < st.m - 1.5 * st.s THEN 'low' WHEN ga.annual > st.m + 1.5 * st.s THEN 'high' END AS kind
  FROM ga JOIN st USING (gauge_id)
)
SELECT gauge_id, count(*) FILTER (WHERE kind = 'low') AS low_count, count(*) FILTER (WHERE kind = 'high') AS high_count
FROM fl GROUP BY gauge_id
