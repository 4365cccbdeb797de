-- uses: projects
WITH bodies AS (
    SELECT sector, entidad, count(*) AS n_projects, count(brecha) AS n_with_gap,
           count(*) FILTER (brecha > 10) AS n_alerts,
           count(*) FILTER (semaforo_reporte = 'PARALIZADO') AS n_stalled,
           weighted_avg(brecha, CASE WHEN costo_actualizado > 0 THEN costo_actualizado END)
               AS weighted_gap,
           n_alerts / nullif(n_with_gap, 0) AS alert_rate
    FROM projects WHERE lifecycle = 'ACTIVE' GROUP BY sector, entidad
)
SELECT *,
       (sum(n_alerts) OVER peers - n_alerts) / nullif(sum(n_with_gap) OVER peers - n_with_gap, 0)
           AS peer_alert_rate,
       CASE WHEN alert_rate IS NOT NULL
            THEN rank() OVER (peers ORDER BY alert_rate DESC NULLS LAST) END::INT AS place
FROM bodies
WINDOW peers AS (PARTITION BY sector)
