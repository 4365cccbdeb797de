-- uses: valid_reports, project_universe, keyword_rules
WITH active AS (
    SELECT * FROM project_universe WHERE lifecycle = 'ACTIVE'
    QUALIFY row_number() OVER (PARTITION BY codigo_unico ORDER BY row_no) = 1
)
SELECT report_id, codigo_unico, ult_fec_decla_estim, brecha, semaforo_brecha, sector, departamento,
       arg_min(category, rule_no) AS categoria_problema
FROM valid_reports
JOIN active USING (codigo_unico)
LEFT JOIN keyword_rules ON regexp_matches(lower(ult_problema), keywords)
WHERE brecha > 10
GROUP BY ALL
