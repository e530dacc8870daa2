WITH annual AS (
    SELECT DISTINCT gauge_id, year, annual, subdivision_id, latitude, longitude
    FROM gauge_years JOIN gauges USING (gauge_id) WHERE annual IS NOT NULL AND NOT isnan(annual)
), boxes AS (
    SELECT subdivision_id, min(latitude) AS s, max(latitude) AS n, min(longitude) AS w, max(longitude) AS e FROM gauges GROUP BY subdivision_id
), cells AS (
    SELECT subdivision_id, s + (i + 0.5) / 50 * (n - s) AS lat, w + (j + 0.5) / 50 * (e - w) AS lon, i, j FROM boxes, range(50) a(i), range(50) b(j)
), nearest AS (
    SELECT a.subdivision_id, a.year, c.lat, min_by(a.annual, {
        'd': sin(radians(a.latitude - c.lat) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(c.lat)) * sin(radians(a.longitude - c.lon) / 2) ** 2,
        'g': a.gauge_id}) AS mm
    FROM annual a JOIN cells c USING (subdivision_id) GROUP BY a.subdivision_id, a.year, c.i, c.j, c.lat
), areal AS (
    SELECT subdivision_id, year, sum(mm * cos(radians(lat))) / sum(cos(radians(lat))) AS areal_mm FROM nearest GROUP BY ALL
), counts AS (
    SELECT subdivision_id, year, count(*) AS n_gauges FROM annual GROUP BY ALL
)
SELECT subdivision_id, year, n_gauges::BIGINT AS n_gauges, areal_mm,
    sum(areal_mm * area_km2) OVER (PARTITION BY year) / sum(area_km2) OVER (PARTITION BY year) AS national_mm
FROM areal JOIN counts USING (subdivision_id, year) LEFT JOIN subdivisions USING (subdivision_id)
