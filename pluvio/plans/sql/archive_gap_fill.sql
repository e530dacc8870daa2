WITH clean AS (
    SELECT DISTINCT gauge_id, year, jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec" FROM gauge_years
), cells AS (
    UNPIVOT (SELECT c.*, g.subdivision_id FROM clean c JOIN gauges g USING (gauge_id))
    ON jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec" INTO NAME name VALUE mm
), observed AS (
    SELECT gauge_id, subdivision_id, year, mm,
        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], name)::INTEGER AS month
    FROM cells WHERE NOT isnan(mm)
), normals AS (
    SELECT gauge_id, month, avg(mm) AS normal FROM observed GROUP BY ALL
), calendar AS (
    SELECT gauge_id, subdivision_id, unnest(range(min(year), max(year) + 1))::INTEGER AS year
    FROM clean JOIN gauges USING (gauge_id) GROUP BY gauge_id, subdivision_id
), wanted AS (
    SELECT c.*, m.month::INTEGER AS month FROM calendar c, range(1, 13) m(month)
), wetness AS (
    SELECT o.subdivision_id, o.year, o.month, avg(o.mm / n.normal) AS r
    FROM observed o JOIN normals n USING (gauge_id, month) WHERE n.normal > 0 GROUP BY ALL
)
SELECT w.gauge_id, w.year, w.month, coalesce(o.mm, n.normal * r.r) AS rain_mm,
    CASE WHEN o.mm IS NOT NULL THEN 'observed' WHEN n.normal * r.r IS NOT NULL THEN 'estimated' END AS source
FROM wanted w
LEFT JOIN observed o ON o.gauge_id = w.gauge_id AND o.year = w.year AND o.month = w.month
LEFT JOIN normals n ON n.gauge_id = w.gauge_id AND n.month = w.month
LEFT JOIN wetness r ON r.subdivision_id = w.subdivision_id AND r.year = w.year AND r.month = w.month
