-- uses: projects
SELECT lifecycle, sector, departamento, semaforo_brecha, count(*) AS n_projects,
       count(DISTINCT entidad) AS n_entities, sum(costo_actualizado) AS total_cost,
       avg(brecha) AS mean_gap
FROM projects
GROUP BY CUBE (lifecycle, sector, departamento, semaforo_brecha)
HAVING count(*) > 0
