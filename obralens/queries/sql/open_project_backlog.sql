-- uses: projects
WITH project_months AS (
    SELECT sector, date_trunc('month', fecha_registro) AS opened,
           CASE WHEN lifecycle = 'CLOSED'
                THEN greatest(date_trunc('month', fec_cierre), opened) END AS closed,
           unnest(range(DATE '2020-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM projects
    WHERE fecha_registro < DATE '2026-07-01' AND (lifecycle = 'ACTIVE' OR fec_cierre IS NOT NULL)
)
SELECT sector, month_start, count(*) FILTER (opened = month_start) AS n_opened,
       count(*) FILTER (closed = month_start) AS n_closed,
       count(*) FILTER (opened <= month_start AND (closed IS NULL OR closed > month_start))
           AS n_open
FROM project_months
GROUP BY sector, month_start
