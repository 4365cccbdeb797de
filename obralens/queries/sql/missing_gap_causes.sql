-- uses: projects
SELECT lifecycle,
       CASE WHEN f12b_row_no IS NULL THEN 'NO_MONITORING'
            WHEN avance_ejecucion IS NULL AND avance_fisico IS NULL THEN 'BOTH_MISSING'
            WHEN avance_ejecucion IS NULL THEN 'NO_FINANCIAL'
            ELSE 'NO_PHYSICAL' END AS cause,
       count(*) AS n_projects, 100 * count(*) / (SELECT count(*) FROM projects) AS pct,
       count(*) FILTER (devengado_acumulado > 0) AS n_spending,
       coalesce(sum(devengado_acumulado) FILTER (devengado_acumulado > 0), 0) AS total_spent
FROM projects
WHERE brecha IS NULL
GROUP BY lifecycle, cause
