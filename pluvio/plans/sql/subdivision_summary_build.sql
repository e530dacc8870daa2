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
)
SELECT g.subdivision_id, ga.year, count(*) AS n_gauges, CASE WHEN count(ga.jan) > 0 THEN ((((sum(CAST(round(ga.jan * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jan * 100) AS BIGINT))) % count(ga.jan)) + count(ga.jan)) % count(ga.jan))) // count(ga.jan)) + CASE WHEN 2 * ((((sum(CAST(round(ga.jan * 100) AS BIGINT))) % count(ga.jan)) + count(ga.jan)) % count(ga.jan)) > count(ga.jan) OR (2 * ((((sum(CAST(round(ga.jan * 100) AS BIGINT))) % count(ga.jan)) + count(ga.jan)) % count(ga.jan)) = count(ga.jan) AND (((sum(CAST(round(ga.jan * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jan * 100) AS BIGINT))) % count(ga.jan)) + count(ga.jan)) % count(ga.jan))) // count(ga.jan)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jan, CASE WHEN count(ga.feb) > 0 THEN ((((sum(CAST(round(ga.feb * 100) AS BIGINT))) - ((((sum(CAST(round(ga.feb * 100) AS BIGINT))) % count(ga.feb)) + count(ga.feb)) % count(ga.feb))) // count(ga.feb)) + CASE WHEN 2 * ((((sum(CAST(round(ga.feb * 100) AS BIGINT))) % count(ga.feb)) + count(ga.feb)) % count(ga.feb)) > count(ga.feb) OR (2 * ((((sum(CAST(round(ga.feb * 100) AS BIGINT))) % count(ga.feb)) + count(ga.feb)) % count(ga.feb)) = count(ga.feb) AND (((sum(CAST(round(ga.feb * 100) AS BIGINT))) - ((((sum(CAST(round(ga.feb * 100) AS BIGINT))) % count(ga.feb)) + count(ga.feb)) % count(ga.feb))) // count(ga.feb)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS feb, CASE WHEN count(ga.mar) > 0 THEN ((((sum(CAST(round(ga.mar * 100) AS BIGINT))) - ((((sum(CAST(round(ga.mar * 100) AS BIGINT))) % count(ga.mar)) + count(ga.mar)) % count(ga.mar))) // count(ga.mar)) + CASE WHEN 2 * ((((sum(CAST(round(ga.mar * 100) AS BIGINT))) % count(ga.mar)) + count(ga.mar)) % count(ga.mar)) > count(ga.mar) OR (2 * ((((sum(CAST(round(ga.mar * 100) AS BIGINT))) % count(ga.mar)) + count(ga.mar)) % count(ga.mar)) = count(ga.mar) AND (((sum(CAST(round(ga.mar * 100) AS BIGINT))) - ((((sum(CAST(round(ga.mar * 100) AS BIGINT))) % count(ga.mar)) + count(ga.mar)) % count(ga.mar))) // count(ga.mar)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS mar, CASE WHEN count(ga.apr) > 0 THEN ((((sum(CAST(round(ga.apr * 100) AS BIGINT))) - ((((sum(CAST(round(ga.apr * 100) AS BIGINT))) % count(ga.apr)) + count(ga.apr)) % count(ga.apr))) // count(ga.apr)) + CASE WHEN 2 * ((((sum(CAST(round(ga.apr * 100) AS BIGINT))) % count(ga.apr)) + count(ga.apr)) % count(ga.apr)) > count(ga.apr) OR (2 * ((((sum(CAST(round(ga.apr * 100) AS BIGINT))) % count(ga.apr)) + count(ga.apr)) % count(ga.apr)) = count(ga.apr) AND (((sum(CAST(round(ga.apr * 100) AS BIGINT))) - ((((sum(CAST(round(ga.apr * 100) AS BIGINT))) % count(ga.apr)) + count(ga.apr)) % count(ga.apr))) // count(ga.apr)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS apr, CASE WHEN count(ga.may) > 0 THEN ((((sum(CAST(round(ga.may * 100) AS BIGINT))) - ((((sum(CAST(round(ga.may * 100) AS BIGINT))) % count(ga.may)) + count(ga.may)) % count(ga.may))) // count(ga.may)) + CASE WHEN 2 * ((((sum(CAST(round(ga.may * 100) AS BIGINT))) % count(ga.may)) + count(ga.may)) % count(ga.may)) > count(ga.may) OR (2 * ((((sum(CAST(round(ga.may * 100) AS BIGINT))) % count(ga.may)) + count(ga.may)) % count(ga.may)) = count(ga.may) AND (((sum(CAST(round(ga.may * 100) AS BIGINT))) - ((((sum(CAST(round(ga.may * 100) AS BIGINT))) % count(ga.may)) + count(ga.may)) % count(ga.may))) // count(ga.may)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS may, CASE WHEN count(ga.jun) > 0 THEN ((((sum(CAST(round(ga.jun * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jun * 100) AS BIGINT))) % count(ga.jun)) + count(ga.jun)) % count(ga.jun))) // count(ga.jun)) + CASE WHEN 2 * ((((sum(CAST(round(ga.jun * 100) AS BIGINT))) % count(ga.jun)) + count(ga.jun)) % count(ga.jun)) > count(ga.jun) OR (2 * ((((sum(CAST(round(ga.jun * 100) AS BIGINT))) % count(ga.jun)) + count(ga.jun)) % count(ga.jun)) = count(ga.jun) AND (((sum(CAST(round(ga.jun * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jun * 100) AS BIGINT))) % count(ga.jun)) + count(ga.jun)) % count(ga.jun))) // count(ga.jun)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jun, CASE WHEN count(ga.jul) > 0 THEN ((((sum(CAST(round(ga.jul * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jul * 100) AS BIGINT))) % count(ga.jul)) + count(ga.jul)) % count(ga.jul))) // count(ga.jul)) + CASE WHEN 2 * ((((sum(CAST(round(ga.jul * 100) AS BIGINT))) % count(ga.jul)) + count(ga.jul)) % count(ga.jul)) > count(ga.jul) OR (2 * ((((sum(CAST(round(ga.jul * 100) AS BIGINT))) % count(ga.jul)) + count(ga.jul)) % count(ga.jul)) = count(ga.jul) AND (((sum(CAST(round(ga.jul * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jul * 100) AS BIGINT))) % count(ga.jul)) + count(ga.jul)) % count(ga.jul))) // count(ga.jul)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jul, CASE WHEN count(ga.aug) > 0 THEN ((((sum(CAST(round(ga.aug * 100) AS BIGINT))) - ((((sum(CAST(round(ga.aug * 100) AS BIGINT))) % count(ga.aug)) + count(ga.aug)) % count(ga.aug))) // count(ga.aug)) + CASE WHEN 2 * ((((sum(CAST(round(ga.aug * 100) AS BIGINT))) % count(ga.aug)) + count(ga.aug)) % count(ga.aug)) > count(ga.aug) OR (2 * ((((sum(CAST(round(ga.aug * 100) AS BIGINT))) % count(ga.aug)) + count(ga.aug)) % count(ga.aug)) = count(ga.aug) AND (((sum(CAST(round(ga.aug * 100) AS BIGINT))) - ((((sum(CAST(round(ga.aug * 100) AS BIGINT))) % count(ga.aug)) + count(ga.aug)) % count(ga.aug))) // count(ga.aug)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS aug, CASE WHEN count(ga.sep) > 0 THEN ((((sum(CAST(round(ga.sep * 100) AS BIGINT))) - ((((sum(CAST(round(ga.sep * 100) AS BIGINT))) % count(ga.sep)) + count(ga.sep)) % count(ga.sep))) // count(ga.sep)) + CASE WHEN 2 * ((((sum(CAST(round(ga.sep * 100) AS BIGINT))) % count(ga.sep)) + count(ga.sep)) % count(ga.sep)) > count(ga.sep) OR (2 * ((((sum(CAST(round(ga.sep * 100) AS BIGINT))) % count(ga.sep)) + count(ga.sep)) % count(ga.sep)) = count(ga.sep) AND (((sum(CAST(round(ga.sep * 100) AS BIGINT))) - ((((sum(CAST(round(ga.sep * 100) AS BIGINT))) % count(ga.sep)) + count(ga.sep)) % count(ga.sep))) // count(ga.sep)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS sep, CASE WHEN count(ga.oct) > 0 THEN ((((sum(CAST(round(ga.oct * 100) AS BIGINT))) - ((((sum(CAST(round(ga.oct * 100) AS BIGINT))) % count(ga.oct)) + count(ga.oct)) % count(ga.oct))) // count(ga.oct)) + CASE WHEN 2 * ((((sum(CAST(round(ga.oct * 100) AS BIGINT))) % count(ga.oct)) + count(ga.oct)) % count(ga.oct)) > count(ga.oct) OR (2 * ((((sum(CAST(round(ga.oct * 100) AS BIGINT))) % count(ga.oct)) + count(ga.oct)) % count(ga.oct)) = count(ga.oct) AND (((sum(CAST(round(ga.oct * 100) AS BIGINT))) - ((((sum(CAST(round(ga.oct * 100) AS BIGINT))) % count(ga.oct)) + count(ga.oct)) % count(ga.oct))) // count(ga.oct)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS oct, CASE WHEN count(ga.nov) > 0 THEN ((((sum(CAST(round(ga.nov * 100) AS BIGINT))) - ((((sum(CAST(round(ga.nov * 100) AS BIGINT))) % count(ga.nov)) + count(ga.nov)) % count(ga.nov))) // count(ga.nov)) + CASE WHEN 2 * ((((sum(CAST(round(ga.nov * 100) AS BIGINT))) % count(ga.nov)) + count(ga.nov)) % count(ga.nov)) > count(ga.nov) OR (2 * ((((sum(CAST(round(ga.nov * 100) AS BIGINT))) % count(ga.nov)) + count(ga.nov)) % count(ga.nov)) = count(ga.nov) AND (((sum(CAST(round(ga.nov * 100) AS BIGINT))) - ((((sum(CAST(round(ga.nov * 100) AS BIGINT))) % count(ga.nov)) + count(ga.nov)) % count(ga.nov))) // count(ga.nov)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS nov, CASE WHEN count(ga.dec) > 0 THEN ((((sum(CAST(round(ga.dec * 100) AS BIGINT))) - ((((sum(CAST(round(ga.dec * 100) AS BIGINT))) % count(ga.dec)) + count(ga.dec)) % count(ga.dec))) // count(ga.dec)) + CASE WHEN 2 * ((((sum(CAST(round(ga.dec * 100) AS BIGINT))) % count(ga.dec)) + count(ga.dec)) % count(ga.dec)) > count(ga.dec) OR (2 * ((((sum(CAST(round(ga.dec * 100) AS BIGINT))) % count(ga.dec)) + count(ga.dec)) % count(ga.dec)) = count(ga.dec) AND (((sum(CAST(round(ga.dec * 100) AS BIGINT))) - ((((sum(CAST(round(ga.dec * 100) AS BIGINT))) % count(ga.dec)) + count(ga.dec)) % count(ga.dec))) // count(ga.dec)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS dec, CASE WHEN count(ga.annual) > 0 THEN ((((sum(CAST(round(ga.annual * 100) AS BIGINT))) - ((((sum(CAST(round(ga.annual * 100) AS BIGINT))) % count(ga.annual)) + count(ga.annual)) % count(ga.annual))) // count(ga.annual)) + CASE WHEN 2 * ((((sum(CAST(round(ga.annual * 100) AS BIGINT))) % count(ga.annual)) + count(ga.annual)) % count(ga.annual)) > count(ga.annual) OR (2 * ((((sum(CAST(round(ga.annual * 100) AS BIGINT))) % count(ga.annual)) + count(ga.annual)) % count(ga.annual)) = count(ga.annual) AND (((sum(CAST(round(ga.annual * 100) AS BIGINT))) - ((((sum(CAST(round(ga.annual * 100) AS BIGINT))) % count(ga.annual)) + count(ga.annual)) % count(ga.annual))) // count(ga.annual)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS annual, CASE WHEN count(ga.jan_feb) > 0 THEN ((((sum(CAST(round(ga.jan_feb * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jan_feb * 100) AS BIGINT))) % count(ga.jan_feb)) + count(ga.jan_feb)) % count(ga.jan_feb))) // count(ga.jan_feb)) + CASE WHEN 2 * ((((sum(CAST(round(ga.jan_feb * 100) AS BIGINT))) % count(ga.jan_feb)) + count(ga.jan_feb)) % count(ga.jan_feb)) > count(ga.jan_feb) OR (2 * ((((sum(CAST(round(ga.jan_feb * 100) AS BIGINT))) % count(ga.jan_feb)) + count(ga.jan_feb)) % count(ga.jan_feb)) = count(ga.jan_feb) AND (((sum(CAST(round(ga.jan_feb * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jan_feb * 100) AS BIGINT))) % count(ga.jan_feb)) + count(ga.jan_feb)) % count(ga.jan_feb))) // count(ga.jan_feb)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jan_feb, CASE WHEN count(ga.mar_may) > 0 THEN ((((sum(CAST(round(ga.mar_may * 100) AS BIGINT))) - ((((sum(CAST(round(ga.mar_may * 100) AS BIGINT))) % count(ga.mar_may)) + count(ga.mar_may)) % count(ga.mar_may))) // count(ga.mar_may)) + CASE WHEN 2 * ((((sum(CAST(round(ga.mar_may * 100) AS BIGINT))) % count(ga.mar_may)) + count(ga.mar_may)) % count(ga.mar_may)) > count(ga.mar_may) OR (2 * ((((sum(CAST(round(ga.mar_may * 100) AS BIGINT))) % count(ga.mar_may)) + count(ga.mar_may)) % count(ga.mar_may)) = count(ga.mar_may) AND (((sum(CAST(round(ga.mar_may * 100) AS BIGINT))) - ((((sum(CAST(round(ga.mar_may * 100) AS BIGINT))) % count(ga.mar_may)) + count(ga.mar_may)) % count(ga.mar_may))) // count(ga.mar_may)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS mar_may, CASE WHEN count(ga.jun_sep) > 0 THEN ((((sum(CAST(round(ga.jun_sep * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jun_sep * 100) AS BIGINT))) % count(ga.jun_sep)) + count(ga.jun_sep)) % count(ga.jun_sep))) // count(ga.jun_sep)) + CASE WHEN 2 * ((((sum(CAST(round(ga.jun_sep * 100) AS BIGINT))) % count(ga.jun_sep)) + count(ga.jun_sep)) % count(ga.jun_sep)) > count(ga.jun_sep) OR (2 * ((((sum(CAST(round(ga.jun_sep * 100) AS BIGINT))) % count(ga.jun_sep)) + count(ga.jun_sep)) % count(ga.jun_sep)) = count(ga.jun_sep) AND (((sum(CAST(round(ga.jun_sep * 100) AS BIGINT))) - ((((sum(CAST(round(ga.jun_sep * 100) AS BIGINT))) % count(ga.jun_sep)) + count(ga.jun_sep)) % count(ga.jun_sep))) // count(ga.jun_sep)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jun_sep, CASE WHEN count(ga.oct_dec) > 0 THEN ((((sum(CAST(round(ga.oct_dec * 100) AS BIGINT))) - ((((sum(CAST(round(ga.oct_dec * 100) AS BIGINT))) % count(ga.oct_dec)) + count(ga.oct_dec)) % count(ga.oct_dec))) // count(ga.oct_dec)) + CASE WHEN 2 * ((((sum(CAST(round(ga.oct_dec * 100) AS BIGINT))) % count(ga.oct_dec)) + count(ga.oct_dec)) % count(ga.oct_dec)) > count(ga.oct_dec) OR (2 * ((((sum(CAST(round(ga.oct_dec * 100) AS BIGINT))) % count(ga.oct_dec)) + count(ga.oct_dec)) % count(ga.oct_dec)) = count(ga.oct_dec) AND (((sum(CAST(round(ga.oct_dec * 100) AS BIGINT))) - ((((sum(CAST(round(ga.oct_dec * 100) AS BIGINT))) % count(ga.oct_dec)) + count(ga.oct_dec)) % count(ga.oct_dec))) // count(ga.oct_dec)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS oct_dec FROM ga JOIN gauges g USING (gauge_id) GROUP BY 1, 2
