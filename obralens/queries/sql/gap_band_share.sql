-- uses: filtered_projects
WITH cells AS (
    SELECT lifecycle_filter, unnest(['NORMAL', 'ALERTA', 'CRITICO', 'SIN DATO']) AS semaforo_brecha
    FROM unnest(['ALL', 'ACTIVE', 'CLOSED']) AS filters (lifecycle_filter)
)
SELECT lifecycle_filter, semaforo_brecha, count(sector) AS n_projects,
       100 * n_projects / nullif(sum(n_projects) OVER same_filter, 0) AS pct,
       (sum(count(*) FILTER (brecha > 10)) OVER same_filter)::BIGINT AS headline
FROM cells LEFT JOIN filtered_projects USING (lifecycle_filter, semaforo_brecha)
GROUP BY lifecycle_filter, semaforo_brecha
WINDOW same_filter AS (PARTITION BY lifecycle_filter)
