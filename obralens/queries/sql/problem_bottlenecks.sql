-- uses: projects_by_axis
WITH overall AS (
    SELECT categoria_problema, 100 * count(*) / sum(count(*)) OVER () AS overall_pct
    FROM projects WHERE categoria_problema <> 'OTRO' GROUP BY categoria_problema
)
SELECT axis, label, categoria_problema, count(*) AS n_projects,
       100 * n_projects / sum(n_projects) OVER same_label AS pct, pct / overall_pct AS lift,
       row_number() OVER (same_label ORDER BY n_projects DESC, categoria_problema) = 1 AS is_main
FROM projects_by_axis JOIN overall USING (categoria_problema)
GROUP BY axis, label, categoria_problema, overall_pct
WINDOW same_label AS (PARTITION BY axis, label)
