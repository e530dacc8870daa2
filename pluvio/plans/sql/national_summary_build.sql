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
SELECT year, CASE WHEN count(jan) > 0 THEN ((((sum(CAST(round(jan * 100) AS BIGINT))) - ((((sum(CAST(round(jan * 100) AS BIGINT))) % count(jan)) + count(jan)) % count(jan))) // count(jan)) + CASE WHEN 2 * ((((sum(CAST(round(jan * 100) AS BIGINT))) % count(jan)) + count(jan)) % count(jan)) > count(jan) OR (2 * ((((sum(CAST(round(jan * 100) AS BIGINT))) % count(jan)) + count(jan)) % count(jan)) = count(jan) AND (((sum(CAST(round(jan * 100) AS BIGINT))) - ((((sum(CAST(round(jan * 100) AS BIGINT))) % count(jan)) + count(jan)) % count(jan))) // count(jan)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jan, CASE WHEN count(feb) > 0 THEN ((((sum(CAST(round(feb * 100) AS BIGINT))) - ((((sum(CAST(round(feb * 100) AS BIGINT))) % count(feb)) + count(feb)) % count(feb))) // count(feb)) + CASE WHEN 2 * ((((sum(CAST(round(feb * 100) AS BIGINT))) % count(feb)) + count(feb)) % count(feb)) > count(feb) OR (2 * ((((sum(CAST(round(feb * 100) AS BIGINT))) % count(feb)) + count(feb)) % count(feb)) = count(feb) AND (((sum(CAST(round(feb * 100) AS BIGINT))) - ((((sum(CAST(round(feb * 100) AS BIGINT))) % count(feb)) + count(feb)) % count(feb))) // count(feb)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS feb, CASE WHEN count(mar) > 0 THEN ((((sum(CAST(round(mar * 100) AS BIGINT))) - ((((sum(CAST(round(mar * 100) AS BIGINT))) % count(mar)) + count(mar)) % count(mar))) // count(mar)) + CASE WHEN 2 * ((((sum(CAST(round(mar * 100) AS BIGINT))) % count(mar)) + count(mar)) % count(mar)) > count(mar) OR (2 * ((((sum(CAST(round(mar * 100) AS BIGINT))) % count(mar)) + count(mar)) % count(mar)) = count(mar) AND (((sum(CAST(round(mar * 100) AS BIGINT))) - ((((sum(CAST(round(mar * 100) AS BIGINT))) % count(mar)) + count(mar)) % count(mar))) // count(mar)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS mar, CASE WHEN count(apr) > 0 THEN ((((sum(CAST(round(apr * 100) AS BIGINT))) - ((((sum(CAST(round(apr * 100) AS BIGINT))) % count(apr)) + count(apr)) % count(apr))) // count(apr)) + CASE WHEN 2 * ((((sum(CAST(round(apr * 100) AS BIGINT))) % count(apr)) + count(apr)) % count(apr)) > count(apr) OR (2 * ((((sum(CAST(round(apr * 100) AS BIGINT))) % count(apr)) + count(apr)) % count(apr)) = count(apr) AND (((sum(CAST(round(apr * 100) AS BIGINT))) - ((((sum(CAST(round(apr * 100) AS BIGINT))) % count(apr)) + count(apr)) % count(apr))) // count(apr)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS apr, CASE WHEN count(may) > 0 THEN ((((sum(CAST(round(may * 100) AS BIGINT))) - ((((sum(CAST(round(may * 100) AS BIGINT))) % count(may)) + count(may)) % count(may))) // count(may)) + CASE WHEN 2 * ((((sum(CAST(round(may * 100) AS BIGINT))) % count(may)) + count(may)) % count(may)) > count(may) OR (2 * ((((sum(CAST(round(may * 100) AS BIGINT))) % count(may)) + count(may)) % count(may)) = count(may) AND (((sum(CAST(round(may * 100) AS BIGINT))) - ((((sum(CAST(round(may * 100) AS BIGINT))) % count(may)) + count(may)) % count(may))) // count(may)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS may, CASE WHEN count(jun) > 0 THEN ((((sum(CAST(round(jun * 100) AS BIGINT))) - ((((sum(CAST(round(jun * 100) AS BIGINT))) % count(jun)) + count(jun)) % count(jun))) // count(jun)) + CASE WHEN 2 * ((((sum(CAST(round(jun * 100) AS BIGINT))) % count(jun)) + count(jun)) % count(jun)) > count(jun) OR (2 * ((((sum(CAST(round(jun * 100) AS BIGINT))) % count(jun)) + count(jun)) % count(jun)) = count(jun) AND (((sum(CAST(round(jun * 100) AS BIGINT))) - ((((sum(CAST(round(jun * 100) AS BIGINT))) % count(jun)) + count(jun)) % count(jun))) // count(jun)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jun, CASE WHEN count(jul) > 0 THEN ((((sum(CAST(round(jul * 100) AS BIGINT))) - ((((sum(CAST(round(jul * 100) AS BIGINT))) % count(jul)) + count(jul)) % count(jul))) // count(jul)) + CASE WHEN 2 * ((((sum(CAST(round(jul * 100) AS BIGINT))) % count(jul)) + count(jul)) % count(jul)) > count(jul) OR (2 * ((((sum(CAST(round(jul * 100) AS BIGINT))) % count(jul)) + count(jul)) % count(jul)) = count(jul) AND (((sum(CAST(round(jul * 100) AS BIGINT))) - ((((sum(CAST(round(jul * 100) AS BIGINT))) % count(jul)) + count(jul)) % count(jul))) // count(jul)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jul, CASE WHEN count(aug) > 0 THEN ((((sum(CAST(round(aug * 100) AS BIGINT))) - ((((sum(CAST(round(aug * 100) AS BIGINT))) % count(aug)) + count(aug)) % count(aug))) // count(aug)) + CASE WHEN 2 * ((((sum(CAST(round(aug * 100) AS BIGINT))) % count(aug)) + count(aug)) % count(aug)) > count(aug) OR (2 * ((((sum(CAST(round(aug * 100) AS BIGINT))) % count(aug)) + count(aug)) % count(aug)) = count(aug) AND (((sum(CAST(round(aug * 100) AS BIGINT))) - ((((sum(CAST(round(aug * 100) AS BIGINT))) % count(aug)) + count(aug)) % count(aug))) // count(aug)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS aug, CASE WHEN count(sep) > 0 THEN ((((sum(CAST(round(sep * 100) AS BIGINT))) - ((((sum(CAST(round(sep * 100) AS BIGINT))) % count(sep)) + count(sep)) % count(sep))) // count(sep)) + CASE WHEN 2 * ((((sum(CAST(round(sep * 100) AS BIGINT))) % count(sep)) + count(sep)) % count(sep)) > count(sep) OR (2 * ((((sum(CAST(round(sep * 100) AS BIGINT))) % count(sep)) + count(sep)) % count(sep)) = count(sep) AND (((sum(CAST(round(sep * 100) AS BIGINT))) - ((((sum(CAST(round(sep * 100) AS BIGINT))) % count(sep)) + count(sep)) % count(sep))) // count(sep)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS sep, CASE WHEN count(oct) > 0 THEN ((((sum(CAST(round(oct * 100) AS BIGINT))) - ((((sum(CAST(round(oct * 100) AS BIGINT))) % count(oct)) + count(oct)) % count(oct))) // count(oct)) + CASE WHEN 2 * ((((sum(CAST(round(oct * 100) AS BIGINT))) % count(oct)) + count(oct)) % count(oct)) > count(oct) OR (2 * ((((sum(CAST(round(oct * 100) AS BIGINT))) % count(oct)) + count(oct)) % count(oct)) = count(oct) AND (((sum(CAST(round(oct * 100) AS BIGINT))) - ((((sum(CAST(round(oct * 100) AS BIGINT))) % count(oct)) + count(oct)) % count(oct))) // count(oct)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS oct, CASE WHEN count(nov) > 0 THEN ((((sum(CAST(round(nov * 100) AS BIGINT))) - ((((sum(CAST(round(nov * 100) AS BIGINT))) % count(nov)) + count(nov)) % count(nov))) // count(nov)) + CASE WHEN 2 * ((((sum(CAST(round(nov * 100) AS BIGINT))) % count(nov)) + count(nov)) % count(nov)) > count(nov) OR (2 * ((((sum(CAST(round(nov * 100) AS BIGINT))) % count(nov)) + count(nov)) % count(nov)) = count(nov) AND (((sum(CAST(round(nov * 100) AS BIGINT))) - ((((sum(CAST(round(nov * 100) AS BIGINT))) % count(nov)) + count(nov)) % count(nov))) // count(nov)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS nov, CASE WHEN count(dec) > 0 THEN ((((sum(CAST(round(dec * 100) AS BIGINT))) - ((((sum(CAST(round(dec * 100) AS BIGINT))) % count(dec)) + count(dec)) % count(dec))) // count(dec)) + CASE WHEN 2 * ((((sum(CAST(round(dec * 100) AS BIGINT))) % count(dec)) + count(dec)) % count(dec)) > count(dec) OR (2 * ((((sum(CAST(round(dec * 100) AS BIGINT))) % count(dec)) + count(dec)) % count(dec)) = count(dec) AND (((sum(CAST(round(dec * 100) AS BIGINT))) - ((((sum(CAST(round(dec * 100) AS BIGINT))) % count(dec)) + count(dec)) % count(dec))) // count(dec)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS dec, CASE WHEN count(annual) > 0 THEN ((((sum(CAST(round(annual * 100) AS BIGINT))) - ((((sum(CAST(round(annual * 100) AS BIGINT))) % count(annual)) + count(annual)) % count(annual))) // count(annual)) + CASE WHEN 2 * ((((sum(CAST(round(annual * 100) AS BIGINT))) % count(annual)) + count(annual)) % count(annual)) > count(annual) OR (2 * ((((sum(CAST(round(annual * 100) AS BIGINT))) % count(annual)) + count(annual)) % count(annual)) = count(annual) AND (((sum(CAST(round(annual * 100) AS BIGINT))) - ((((sum(CAST(round(annual * 100) AS BIGINT))) % count(annual)) + count(annual)) % count(annual))) // count(annual)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS annual, CASE WHEN count(jan_feb) > 0 THEN ((((sum(CAST(round(jan_feb * 100) AS BIGINT))) - ((((sum(CAST(round(jan_feb * 100) AS BIGINT))) % count(jan_feb)) + count(jan_feb)) % count(jan_feb))) // count(jan_feb)) + CASE WHEN 2 * ((((sum(CAST(round(jan_feb * 100) AS BIGINT))) % count(jan_feb)) + count(jan_feb)) % count(jan_feb)) > count(jan_feb) OR (2 * ((((sum(CAST(round(jan_feb * 100) AS BIGINT))) % count(jan_feb)) + count(jan_feb)) % count(jan_feb)) = count(jan_feb) AND (((sum(CAST(round(jan_feb * 100) AS BIGINT))) - ((((sum(CAST(round(jan_feb * 100) AS BIGINT))) % count(jan_feb)) + count(jan_feb)) % count(jan_feb))) // count(jan_feb)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jan_feb, CASE WHEN count(mar_may) > 0 THEN ((((sum(CAST(round(mar_may * 100) AS BIGINT))) - ((((sum(CAST(round(mar_may * 100) AS BIGINT))) % count(mar_may)) + count(mar_may)) % count(mar_may))) // count(mar_may)) + CASE WHEN 2 * ((((sum(CAST(round(mar_may * 100) AS BIGINT))) % count(mar_may)) + count(mar_may)) % count(mar_may)) > count(mar_may) OR (2 * ((((sum(CAST(round(mar_may * 100) AS BIGINT))) % count(mar_may)) + count(mar_may)) % count(mar_may)) = count(mar_may) AND (((sum(CAST(round(mar_may * 100) AS BIGINT))) - ((((sum(CAST(round(mar_may * 100) AS BIGINT))) % count(mar_may)) + count(mar_may)) % count(mar_may))) // count(mar_may)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS mar_may, CASE WHEN count(jun_sep) > 0 THEN ((((sum(CAST(round(jun_sep * 100) AS BIGINT))) - ((((sum(CAST(round(jun_sep * 100) AS BIGINT))) % count(jun_sep)) + count(jun_sep)) % count(jun_sep))) // count(jun_sep)) + CASE WHEN 2 * ((((sum(CAST(round(jun_sep * 100) AS BIGINT))) % count(jun_sep)) + count(jun_sep)) % count(jun_sep)) > count(jun_sep) OR (2 * ((((sum(CAST(round(jun_sep * 100) AS BIGINT))) % count(jun_sep)) + count(jun_sep)) % count(jun_sep)) = count(jun_sep) AND (((sum(CAST(round(jun_sep * 100) AS BIGINT))) - ((((sum(CAST(round(jun_sep * 100) AS BIGINT))) % count(jun_sep)) + count(jun_sep)) % count(jun_sep))) // count(jun_sep)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS jun_sep, CASE WHEN count(oct_dec) > 0 THEN ((((sum(CAST(round(oct_dec * 100) AS BIGINT))) - ((((sum(CAST(round(oct_dec * 100) AS BIGINT))) % count(oct_dec)) + count(oct_dec)) % count(oct_dec))) // count(oct_dec)) + CASE WHEN 2 * ((((sum(CAST(round(oct_dec * 100) AS BIGINT))) % count(oct_dec)) + count(oct_dec)) % count(oct_dec)) > count(oct_dec) OR (2 * ((((sum(CAST(round(oct_dec * 100) AS BIGINT))) % count(oct_dec)) + count(oct_dec)) % count(oct_dec)) = count(oct_dec) AND (((sum(CAST(round(oct_dec * 100) AS BIGINT))) - ((((sum(CAST(round(oct_dec * 100) AS BIGINT))) % count(oct_dec)) + count(oct_dec)) % count(oct_dec))) // count(oct_dec)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS oct_dec FROM ga GROUP BY year
