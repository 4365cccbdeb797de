-- uses: projects, monitoring_upsert
WITH filled AS (
    SELECT codigo_unico, semaforo_brecha AS previous_band,
           coalesce(report.avance_fisico,
                    CASE WHEN lifecycle = 'ACTIVE' THEN numbers['avance_fisico'] END,
                    CASE WHEN tiene_avan_fisico = 'NO' THEN 0 END,
                    CASE WHEN lifecycle = 'CLOSED' THEN 100 END) AS physical,
           report.avance_ejecucion AS financial, report.devengado_acumulado,
           report.ult_fec_decla_estim, true AS refreshed
    FROM projects
    JOIN monitoring_upsert AS report USING (codigo_unico)
    LEFT JOIN (FROM typed_rows WHERE dataset = 'detalle') USING (row_no)
    WHERE origin <> 'KEPT'
    UNION ALL
    SELECT codigo_unico, semaforo_brecha, avance_fisico, avance_ejecucion, devengado_acumulado,
           ult_fec_decla_estim, false
    FROM projects ANTI JOIN (FROM monitoring_upsert WHERE origin <> 'KEPT') USING (codigo_unico)
)
SELECT codigo_unico AS sk_proyecto, refreshed, previous_band,
       CASE WHEN physical > 100 THEN 100 ELSE physical END AS avance_fisico,
       CASE WHEN financial > 100 THEN 100 ELSE financial END AS avance_ejecucion,
       avance_ejecucion - avance_fisico AS brecha, devengado_acumulado,
       date_sub('day', ult_fec_decla_estim, TIMESTAMP '2026-06-30') AS dias_sin_reporte,
       coalesce(strftime(ult_fec_decla_estim, '%Y%m%d')::BIGINT, -1)
           AS sk_tiempo_ult_fec_decla_estim,
       CASE WHEN brecha IS NULL THEN 'SIN DATO'
            WHEN brecha <= 10 THEN 'NORMAL'
            WHEN brecha <= 30 THEN 'ALERTA'
            ELSE 'CRITICO' END AS semaforo_brecha,
       CASE WHEN dias_sin_reporte IS NULL THEN 'SIN DATO'
            WHEN dias_sin_reporte <= 30 THEN 'AL DIA'
            WHEN dias_sin_reporte <= 90 THEN 'REZAGADO'
            ELSE 'PARALIZADO' END AS semaforo_reporte
FROM filled
