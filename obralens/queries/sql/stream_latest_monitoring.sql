-- uses: valid_reports
SELECT codigo_unico, report_id, ult_fec_decla_estim, physical AS avance_fisico,
       financial AS avance_ejecucion, brecha, semaforo_brecha
FROM valid_reports
QUALIFY turn = max(turn) OVER (PARTITION BY codigo_unico)
