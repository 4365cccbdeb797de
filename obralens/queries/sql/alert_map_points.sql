-- uses: projects
SELECT codigo_unico, lifecycle, sector, departamento, latitud, longitud, brecha, semaforo_brecha
FROM projects
WHERE semaforo_brecha IN ('ALERTA', 'CRITICO')
  AND abs(latitud) <= 90 AND abs(longitud) <= 180 AND NOT (latitud = 0 AND longitud = 0)
