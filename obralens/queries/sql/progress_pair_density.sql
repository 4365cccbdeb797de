-- uses: projects
SELECT lifecycle,
       5 * greatest(0, least(19, floor(avance_fisico * 20 / 100))) AS physical_from,
       5 * greatest(0, least(19, floor(avance_ejecucion * 20 / 100))) AS financial_from,
       count(*) AS n_projects, count(*) FILTER (brecha > 10) AS n_alerts,
       sum(costo_actualizado) AS total_cost
FROM projects
WHERE brecha IS NOT NULL
GROUP BY ALL
