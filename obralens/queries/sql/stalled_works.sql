-- uses: valid_reports, projects
WITH marked AS (
    SELECT *, physical > lag(physical) OVER (PARTITION BY codigo_unico ORDER BY turn) AS rises
    FROM valid_reports WHERE physical IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (rises) OVER (PARTITION BY codigo_unico ORDER BY turn) AS run
    FROM marked
),
standstills AS (
    SELECT codigo_unico, min(ult_fec_decla_estim) AS stalled_from,
           max(ult_fec_decla_estim) AS stalled_to,
           lead(stalled_from) OVER (PARTITION BY codigo_unico ORDER BY run) AS resumed_at,
           date_sub('day', stalled_from, stalled_to) AS days_stalled, count(*) AS n_reports,
           min(physical) AS avance_fisico,
           CASE WHEN count(devengado_acumulado) > 1
                THEN arg_max(devengado_acumulado, turn) - arg_min(devengado_acumulado, turn)
           END AS spent_meanwhile
    FROM numbered
    GROUP BY codigo_unico, run
)
SELECT standstills.*, sector, departamento
FROM standstills JOIN projects USING (codigo_unico)
WHERE lifecycle = 'ACTIVE' AND standstills.avance_fisico < 100 AND days_stalled > 90
