-- uses: projects
SELECT year(fec_ini_ejecucion)::INT AS cohort, count(*) AS n_projects, count(brecha) AS n_with_gap,
       avg(brecha) AS mean_gap, quantile_cont(brecha, 0.5) AS median_gap,
       quantile_cont(brecha, 0.9) AS p90_gap,
       100 * count(*) FILTER (brecha > 10) / nullif(n_with_gap, 0) AS pct_alerts
FROM projects
WHERE fec_ini_ejecucion IS NOT NULL
GROUP BY cohort
