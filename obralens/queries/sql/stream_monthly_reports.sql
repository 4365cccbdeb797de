-- uses: valid_reports
SELECT date_trunc('month', ult_fec_decla_estim)::DATE AS month_start, semaforo_brecha,
       count(*) AS n_reports,
       count(*) FILTER (received_at > ult_fec_decla_estim + INTERVAL 720 HOUR) AS n_late,
       avg(brecha) AS mean_gap
FROM valid_reports
GROUP BY ALL
