-- uses: code_counts
WITH findings (codigo_unico, finding) AS (
    SELECT codigo_unico, 'ACTIVE_AND_CLOSED' FROM code_counts WHERE n_detalle > 0 AND n_cierre > 0
    UNION
    SELECT codigo_unico, 'MONITORED_ONLY' FROM code_counts WHERE n_detalle + n_cierre = 0
    UNION
    SELECT codigo_unico, 'FORM_MISSING' FROM code_counts JOIN detalle_cleaned USING (codigo_unico)
    WHERE n_f12b = 0 AND tiene_f12b = 'SI'
)
SELECT * FROM findings JOIN code_counts USING (codigo_unico)
