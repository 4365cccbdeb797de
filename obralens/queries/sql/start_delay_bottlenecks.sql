-- uses: projects_by_axis
SELECT axis, label, count(*) FILTER (dias_arranque >= 0) AS n_projects,
       count(*) FILTER (dias_arranque < 0) AS n_negative,
       quantile_cont(dias_arranque, 0.5) FILTER (dias_arranque >= 0) AS median_days,
       quantile_cont(dias_arranque, 0.9) FILTER (dias_arranque >= 0) AS p90_days,
       CASE WHEN n_projects > 0
            THEN rank() OVER (PARTITION BY axis ORDER BY median_days DESC NULLS LAST)
       END::INT AS place
FROM projects_by_axis
WHERE dias_arranque IS NOT NULL
GROUP BY axis, label
