-- uses: valid_reports
WITH states AS (
    SELECT month_start::DATE AS month_start, semaforo_brecha, brecha, received_at
    FROM range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS months (month_start)
    JOIN valid_reports ON received_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, codigo_unico ORDER BY turn DESC) = 1
)
SELECT month_start, semaforo_brecha, count(*) AS n_codes,
       count(*) FILTER (received_at < month_start) AS n_carried, avg(brecha) AS mean_gap
FROM states
GROUP BY month_start, semaforo_brecha
