-- uses: filtered_projects
SELECT lifecycle_filter, sector, count(*) AS n_projects, count(brecha) AS n_with_gap,
       avg(brecha) AS mean_gap,
       count(*) FILTER (semaforo_brecha = 'ALERTA') AS n_alerta,
       count(*) FILTER (semaforo_brecha = 'CRITICO') AS n_critico
FROM filtered_projects
GROUP BY ALL
