-- uses: valid_reports
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY codigo_unico ORDER BY turn)
            - row_number() OVER (PARTITION BY codigo_unico, semaforo_brecha ORDER BY turn) AS run
    FROM valid_reports WHERE brecha IS NOT NULL
)
SELECT codigo_unico, row_number() OVER in_order AS spell_no, semaforo_brecha,
       min(ult_fec_decla_estim) AS valid_from, lead(valid_from) OVER in_order AS valid_to,
       count(*) AS n_reports, max(brecha) AS max_gap
FROM marked
GROUP BY codigo_unico, semaforo_brecha, run
WINDOW in_order AS (PARTITION BY codigo_unico ORDER BY min(turn))
