-- uses: f12b_typed, valid_reports
WITH starting AS (
    SELECT * FROM f12b_typed WHERE codigo_unico IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_unico ORDER BY row_no) = 1
)
SELECT codigo_unico,
       CASE WHEN report_id IS NULL THEN 'KEPT'
            WHEN count(row_no) OVER same_code > 0 THEN 'UPDATED'
            ELSE 'INSERTED' END AS origin,
       report_id, ult_fec_decla_estim, avance_fisico, avance_ejecucion, devengado_acumulado,
       ult_problema
FROM (FROM starting UNION ALL BY NAME FROM valid_reports)
WINDOW same_code AS (PARTITION BY codigo_unico)
QUALIFY row_number() OVER (same_code ORDER BY ult_fec_decla_estim DESC NULLS LAST,
                                              report_id DESC NULLS LAST) = 1
