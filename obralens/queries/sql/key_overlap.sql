-- uses: code_counts
WITH sizes AS (
    SELECT count(*) FILTER (n_detalle > 0) AS detalle,
           count(*) FILTER (n_f12b > 0) AS f12b,
           count(*) FILTER (n_cierre > 0) AS cierre,
           count(*) FILTER (n_detalle > 0 AND n_f12b > 0) AS detalle_f12b,
           count(*) FILTER (n_detalle > 0 AND n_cierre > 0) AS detalle_cierre,
           count(*) FILTER (n_f12b > 0 AND n_cierre > 0) AS f12b_cierre,
           count(*) FILTER (n_detalle > 0 AND n_f12b > 0 AND n_cierre > 0) AS all_three
    FROM code_counts WHERE codigo_unico IS NOT NULL
)
SELECT code_set, n_codes, 100 * n_codes / nullif((SELECT detalle FROM sizes), 0) AS pct_of_detalle
FROM sizes UNPIVOT (n_codes FOR code_set IN (COLUMNS(*)))
