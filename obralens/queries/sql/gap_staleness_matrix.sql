-- uses: projects
SELECT departamento, semaforo_brecha, semaforo_reporte, count(*) AS n_projects,
       100 * n_projects / sum(n_projects) OVER (PARTITION BY departamento) AS pct_of_region,
       sum(devengado_acumulado) AS total_spent
FROM projects
WHERE lifecycle = 'ACTIVE'
GROUP BY departamento, semaforo_brecha, semaforo_reporte
