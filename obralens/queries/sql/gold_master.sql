-- uses: silver_master
WITH ruled AS (
    SELECT * REPLACE (
        CASE WHEN avance_fisico > 100 OR (avance_fisico IS NULL AND lifecycle = 'CLOSED') THEN 100
             ELSE avance_fisico END AS avance_fisico,
        CASE WHEN avance_ejecucion > 100 THEN 100 ELSE avance_ejecucion END AS avance_ejecucion)
    FROM silver_master
)
SELECT *, avance_ejecucion - avance_fisico AS brecha,
       date_sub('day', ult_fec_decla_estim, TIMESTAMP '2026-06-30') AS dias_sin_reporte,
       date_sub('day', fecha_registro, fec_ini_ejecucion) AS dias_arranque,
       date_sub('day', fec_ini_ejecucion, fec_fin_ejecucion) AS dias_planificados,
       (avance_fisico IS NULL)::TINYINT AS flag_sin_avance_fisico,
       (fec_fin_ejecucion <= fec_ini_ejecucion)::TINYINT AS flag_fechas_inconsistentes
FROM ruled
