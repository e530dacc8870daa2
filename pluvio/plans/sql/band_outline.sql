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
tr AS (SELECT gauge_id, year, annual AS y FROM ga WHERE year <= 2000 AND annual IS NOT NULL),
md AS (
  SELECT gauge_id, count(*) AS n, regr_slope(y, year) AS b, regr_intercept(y, year) AS a,
    regr_sxx(y, year) AS sxx, regr_syy(y, year) AS syy, regr_sxy(y, year) AS sxy, max(year) AS l
  FROM tr GROUP BY gauge_id HAVING count(*) >= 2
),
md2 AS (
  SELECT *, CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) ELSE 0 END AS r FROM md
),
fc0 AS (
  SELECT tr.gauge_id, make_date(tr.year, 1, 1) AS ds, md2.a + md2.b * tr.year AS yhat, md2.r
  FROM tr JOIN md2 USING (gauge_id)
  UNION ALL
  SELECT gauge_id, make_date(l + i, 12, 31) AS ds, a + b * (l + i) AS yhat, r
  FROM md2, range(0, 45) AS t(i)
),
fc AS (
  SELECT gauge_id, ds, yhat, yhat - 1.28155 * r AS yhat_lower, yhat + 1.28155 * r AS yhat_upper FROM fc0
),
b AS (SELECT *, row_number() OVER (PARTITION BY gauge_id ORDER BY ds) AS i, count(*) OVER (PARTITION BY gauge_id) AS n FROM fc WHERE year(ds) > 2015)
SELECT gauge_id, CAST(i AS INTEGER) AS vertex, ds, 'upper' AS side, yhat_upper AS value FROM b
UNION ALL
SELECT gauge_id, CAST(2 * n - i + 1 AS INTEGER) AS vertex, ds, 'lower' AS side, yhat_lower AS value FROM b
