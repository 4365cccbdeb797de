-- The reports with a code and a time not after their receipt, with their own gap and its band.
-- uses: typed_reports
SELECT *,
       CASE WHEN avance_fisico > 100 THEN 100 ELSE avance_fisico END AS physical,
       CASE WHEN avance_ejecucion > 100 THEN 100 ELSE avance_ejecucion END AS financial,
       financial - physical AS brecha,
       CASE WHEN brecha IS NULL THEN 'SIN DATO'
            WHEN brecha <= 10 THEN 'NORMAL'
            WHEN brecha <= 30 THEN 'ALERTA'
            ELSE 'CRITICO' END AS semaforo_brecha,
       row_number() OVER (PARTITION BY codigo_unico ORDER BY ult_fec_decla_estim, report_id) AS turn
FROM typed_reports
WHERE codigo_unico IS NOT NULL AND ult_fec_decla_estim <= received_at
