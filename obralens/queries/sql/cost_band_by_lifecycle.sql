-- uses: projects
SELECT rango_costo, lifecycle, count(*) AS n_projects,
       100 * n_projects / sum(n_projects) OVER () AS pct, count(brecha) AS n_with_gap,
       count(*) FILTER (brecha < 0) AS n_negative_gap, count(*) FILTER (brecha > 10) AS n_alerts,
       avg(brecha) AS mean_gap
FROM projects
GROUP BY rango_costo, lifecycle
