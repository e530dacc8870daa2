WITH nat AS (SELECT year, CASE WHEN isnan(jan) THEN NULL ELSE jan END AS jan, CASE WHEN isnan(feb) THEN NULL ELSE feb END AS feb, CASE WHEN isnan(mar) THEN NULL ELSE mar END AS mar, CASE WHEN isnan(apr) THEN NULL ELSE apr END AS apr, CASE WHEN isnan(may) THEN NULL ELSE may END AS may, CASE WHEN isnan(jun) THEN NULL ELSE jun END AS jun, CASE WHEN isnan(jul) THEN NULL ELSE jul END AS jul, CASE WHEN isnan(aug) THEN NULL ELSE aug END AS aug, CASE WHEN isnan(sep) THEN NULL ELSE sep END AS sep, CASE WHEN isnan(oct) THEN NULL ELSE oct END AS oct, CASE WHEN isnan(nov) THEN NULL ELSE nov END AS nov, CASE WHEN isnan(dec) THEN NULL ELSE dec END AS dec, CASE WHEN isnan(annual) THEN NULL ELSE annual END AS annual, CASE WHEN isnan(jan_feb) THEN NULL ELSE jan_feb END AS jan_feb, CASE WHEN isnan(mar_may) THEN NULL ELSE mar_may END AS mar_may, CASE WHEN isnan(jun_sep) THEN NULL ELSE jun_sep END AS jun_sep, CASE WHEN isnan(oct_dec) THEN NULL ELSE oct_dec END AS oct_dec FROM national_years)
SELECT 'jan_feb' AS season, 'annual' AS against, covar_samp(jan_feb, annual) / nullif(stddev_samp(jan_feb) FILTER (WHERE annual IS NOT NULL) * stddev_samp(annual) FILTER (WHERE jan_feb IS NOT NULL), 0) AS correlation FROM nat
UNION ALL
SELECT 'mar_may' AS season, 'annual' AS against, covar_samp(mar_may, annual) / nullif(stddev_samp(mar_may) FILTER (WHERE annual IS NOT NULL) * stddev_samp(annual) FILTER (WHERE mar_may IS NOT NULL), 0) AS correlation FROM nat
UNION ALL
SELECT 'jun_sep' AS season, 'annual' AS against, covar_samp(jun_sep, annual) / nullif(stddev_samp(jun_sep) FILTER (WHERE annual IS NOT NULL) * stddev_samp(annual) FILTER (WHERE jun_sep IS NOT NULL), 0) AS correlation FROM nat
UNION ALL
SELECT 'oct_dec' AS season, 'annual' AS against, covar_samp(oct_dec, annual) / nullif(stddev_samp(oct_dec) FILTER (WHERE annual IS NOT NULL) * stddev_samp(annual) FILTER (WHERE oct_dec IS NOT NULL), 0) AS correlation FROM nat
UNION ALL
SELECT 'jan_feb' AS season, 'jun_sep' AS against, covar_samp(jan_feb, jun_sep) / nullif(stddev_samp(jan_feb) FILTER (WHERE jun_sep IS NOT NULL) * stddev_samp(jun_sep) FILTER (WHERE jan_feb IS NOT NULL), 0) AS correlation FROM nat
UNION ALL
SELECT 'mar_may' AS season, 'jun_sep' AS against, covar_samp(mar_may, jun_sep) / nullif(stddev_samp(mar_may) FILTER (WHERE jun_sep IS NOT NULL) * stddev_samp(jun_sep) FILTER (WHERE mar_may IS NOT NULL), 0) AS correlation FROM nat
UNION ALL
SELECT 'oct_dec' AS season, 'jun_sep' AS against, covar_samp(oct_dec, jun_sep) / nullif(stddev_samp(oct_dec) FILTER (WHERE jun_sep IS NOT NULL) * stddev_samp(jun_sep) FILTER (WHERE oct_dec IS NOT NULL), 0) AS correlation FROM nat
