-- uses: projects
WITH rated AS (
    SELECT departamento, brecha, (brecha > 10)::INT AS is_alert,
           CASE WHEN count(brecha) OVER alike >= 20 THEN avg(is_alert) OVER alike
                ELSE avg(is_alert) OVER (PARTITION BY lifecycle) END AS rate
    FROM projects
    WINDOW alike AS (PARTITION BY lifecycle, sector, rango_costo)
)
SELECT departamento, count(*) AS n_projects, count(brecha) AS n_with_gap,
       count(*) FILTER (is_alert = 1) AS n_alerts,
       coalesce(sum(rate) FILTER (brecha IS NULL), 0) AS hidden_alerts,
       100 * (n_alerts + hidden_alerts) / n_projects AS pct_alerts
FROM rated
GROUP BY departamento
