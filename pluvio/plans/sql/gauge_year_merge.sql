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
p AS (SELECT gauge_id, year, bool_or(month = 1) AS has_jan, max(rain_mm) FILTER (WHERE month = 1) AS rep_jan, bool_or(month = 2) AS has_feb, max(rain_mm) FILTER (WHERE month = 2) AS rep_feb, bool_or(month = 3) AS has_mar, max(rain_mm) FILTER (WHERE month = 3) AS rep_mar, bool_or(month = 4) AS has_apr, max(rain_mm) FILTER (WHERE month = 4) AS rep_apr, bool_or(month = 5) AS has_may, max(rain_mm) FILTER (WHERE month = 5) AS rep_may, bool_or(month = 6) AS has_jun, max(rain_mm) FILTER (WHERE month = 6) AS rep_jun, bool_or(month = 7) AS has_jul, max(rain_mm) FILTER (WHERE month = 7) AS rep_jul, bool_or(month = 8) AS has_aug, max(rain_mm) FILTER (WHERE month = 8) AS rep_aug, bool_or(month = 9) AS has_sep, max(rain_mm) FILTER (WHERE month = 9) AS rep_sep, bool_or(month = 10) AS has_oct, max(rain_mm) FILTER (WHERE month = 10) AS rep_oct, bool_or(month = 11) AS has_nov, max(rain_mm) FILTER (WHERE month = 11) AS rep_nov, bool_or(month = 12) AS has_dec, max(rain_mm) FILTER (WHERE month = 12) AS rep_dec FROM eff GROUP BY gauge_id, year),
nm AS (SELECT g.gauge_id, s.subdivision_name FROM gauges g LEFT JOIN subdivisions s USING (subdivision_id))
SELECT coalesce(a.gauge_id, p.gauge_id) AS gauge_id, coalesce(a.year, p.year) AS year,
  CASE WHEN a.gauge_id IS NOT NULL THEN a.subdivision ELSE nm.subdivision_name END AS subdivision,
  CASE WHEN p.has_jan THEN p.rep_jan ELSE a.jan END AS jan, CASE WHEN p.has_feb THEN p.rep_feb ELSE a.feb END AS feb, CASE WHEN p.has_mar THEN p.rep_mar ELSE a.mar END AS mar, CASE WHEN p.has_apr THEN p.rep_apr ELSE a.apr END AS apr, CASE WHEN p.has_may THEN p.rep_may ELSE a.may END AS may, CASE WHEN p.has_jun THEN p.rep_jun ELSE a.jun END AS jun, CASE WHEN p.has_jul THEN p.rep_jul ELSE a.jul END AS jul, CASE WHEN p.has_aug THEN p.rep_aug ELSE a.aug END AS aug, CASE WHEN p.has_sep THEN p.rep_sep ELSE a.sep END AS sep, CASE WHEN p.has_oct THEN p.rep_oct ELSE a.oct END AS oct, CASE WHEN p.has_nov THEN p.rep_nov ELSE a.nov END AS nov, CASE WHEN p.has_dec THEN p.rep_dec ELSE a.dec END AS dec,
  CASE WHEN coalesce(p.has_jan, false) OR coalesce(p.has_feb, false) OR coalesce(p.has_mar, false) OR coalesce(p.has_apr, false) OR coalesce(p.has_may, false) OR coalesce(p.has_jun, false) OR coalesce(p.has_jul, false) OR coalesce(p.has_aug, false) OR coalesce(p.has_sep, false) OR coalesce(p.has_oct, false) OR coalesce(p.has_nov, false) OR coalesce(p.has_dec, false) THEN (CASE WHEN p.has_jan THEN p.rep_jan ELSE a.jan END) + (CASE WHEN p.has_feb THEN p.rep_feb ELSE a.feb END) + (CASE WHEN p.has_mar THEN p.rep_mar ELSE a.mar END) + (CASE WHEN p.has_apr THEN p.rep_apr ELSE a.apr END) + (CASE WHEN p.has_may THEN p.rep_may ELSE a.may END) + (CASE WHEN p.has_jun THEN p.rep_jun ELSE a.jun END) + (CASE WHEN p.has_jul THEN p.rep_jul ELSE a.jul END) + (CASE WHEN p.has_aug THEN p.rep_aug ELSE a.aug END) + (CASE WHEN p.has_sep THEN p.rep_sep ELSE a.sep END) + (CASE WHEN p.has_oct THEN p.rep_oct ELSE a.oct END) + (CASE WHEN p.has_nov THEN p.rep_nov ELSE a.nov END) + (CASE WHEN p.has_dec THEN p.rep_dec ELSE a.dec END) ELSE a.annual END AS annual,
  CASE WHEN coalesce(p.has_jan, false) OR coalesce(p.has_feb, false) THEN (CASE WHEN p.has_jan THEN p.rep_jan ELSE a.jan END) + (CASE WHEN p.has_feb THEN p.rep_feb ELSE a.feb END) ELSE a.jan_feb END AS jan_feb, CASE WHEN coalesce(p.has_mar, false) OR coalesce(p.has_apr, false) OR coalesce(p.has_may, false) THEN (CASE WHEN p.has_mar THEN p.rep_mar ELSE a.mar END) + (CASE WHEN p.has_apr THEN p.rep_apr ELSE a.apr END) + (CASE WHEN p.has_may THEN p.rep_may ELSE a.may END) ELSE a.mar_may END AS mar_may, CASE WHEN coalesce(p.has_jun, false) OR coalesce(p.has_jul, false) OR coalesce(p.has_aug, false) OR coalesce(p.has_sep, false) THEN (CASE WHEN p.has_jun THEN p.rep_jun ELSE a.jun END) + (CASE WHEN p.has_jul THEN p.rep_jul ELSE a.jul END) + (CASE WHEN p.has_aug THEN p.rep_aug ELSE a.aug END) + (CASE WHEN p.has_sep THEN p.rep_sep ELSE a.sep END) ELSE a.jun_sep END AS jun_sep, CASE WHEN coalesce(p.has_oct, false) OR coalesce(p.has_nov, false) OR coalesce(p.has_dec, false) THEN (CASE WHEN p.has_oct THEN p.rep_oct ELSE a.oct END) + (CASE WHEN p.has_nov THEN p.rep_nov ELSE a.nov END) + (CASE WHEN p.has_dec THEN p.rep_dec ELSE a.dec END) ELSE a.oct_dec END AS oct_dec,
  CASE WHEN a.gauge_id IS NOT NULL AND p.gauge_id IS NOT NULL THEN 'both' WHEN a.gauge_id IS NOT NULL THEN 'archive' ELSE 'reports' END AS source
FROM ga a FULL OUTER JOIN p ON a.gauge_id = p.gauge_id AND a.year = p.year
LEFT JOIN nm ON nm.gauge_id = coalesce(a.gauge_id, p.gauge_id)
