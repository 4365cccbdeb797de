-- uses: projects
SELECT sector, threshold, count(*) FILTER (brecha > 10 AND brecha <= threshold) AS n_alerta,
       count(*) FILTER (brecha > threshold) AS n_critico,
       coalesce(sum(costo_actualizado) FILTER (brecha > threshold), 0) AS critical_cost
FROM (SELECT *, unnest(range(20, 41))::INT AS threshold FROM projects WHERE brecha IS NOT NULL)
GROUP BY sector, threshold
