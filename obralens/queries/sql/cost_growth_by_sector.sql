-- uses: projects
SELECT sector,
       CASE WHEN costo_actualizado < monto_viable THEN 'REDUCED'
            WHEN costo_actualizado = monto_viable THEN 'UNCHANGED'
            WHEN costo_actualizado <= monto_viable * 1.25::DOUBLE THEN 'GROWN'
            ELSE 'OVERRUN' END AS cost_change,
       count(*) AS n_projects,
       100 * n_projects / sum(n_projects) OVER (PARTITION BY sector) AS pct_of_sector,
       sum(costo_actualizado - monto_viable) AS added_cost, count(brecha) AS n_with_gap,
       count(*) FILTER (brecha > 10) AS n_alerts, avg(brecha) AS mean_gap
FROM projects
WHERE monto_viable > 0 AND costo_actualizado > 0
GROUP BY sector, cost_change
