-- uses: projects
WITH sites AS (
    SELECT codigo_unico, ubigeo, latitud, longitud, latitud = 0 AND longitud = 0 AS is_zero,
           abs(latitud) <= 90 AND abs(longitud) <= 180 AS on_globe
    FROM projects WHERE latitud IS NOT NULL AND longitud IS NOT NULL
), centres AS (
    SELECT ubigeo, radians(median(latitud)) AS north, radians(median(longitud)) AS east
    FROM sites WHERE on_globe AND NOT is_zero GROUP BY ubigeo
), measured AS (
    SELECT *,
           [CASE WHEN abs(site[1]) <= 90 AND abs(site[2]) <= 180 AND NOT is_zero
                 THEN 2 * 6371 * asin(sqrt(
                     sin((north - radians(site[1])) / 2) ^ 2
                     + cos(north) * cos(radians(site[1])) * sin((east - radians(site[2])) / 2) ^ 2))
            END FOR site IN [[latitud, longitud], [longitud, latitud]]] AS km
    FROM sites LEFT JOIN centres USING (ubigeo)
)
SELECT codigo_unico, ubigeo, latitud, longitud,
       CASE WHEN is_zero THEN 'ZERO'
            WHEN km[2] <= 100 THEN 'SWAPPED'
            WHEN on_globe THEN 'FAR'
            ELSE 'OFF_GLOBE' END AS finding,
       km[1] AS distance_km
FROM measured
WHERE is_zero OR NOT on_globe OR km[1] > 100
