-- uses: project_days
WITH findings (check_name, subject, n) AS (
    SELECT 'REPEATED', 'sk_proyecto', 0
    UNION ALL SELECT 'NULL_KEY', 'sk_ubicacion', count(*) FROM projects WHERE ubigeo IS NULL
    UNION ALL SELECT 'NULL_KEY', 'sk_institucion', 0
    UNION ALL SELECT 'NULL_KEY', 'sk_estructura', 0
    UNION ALL SELECT 'NO_CALENDAR_DAY', 'sk_tiempo_' || role, count(date_role) - count(moment)
              FROM unnest(['fecha_registro', 'fecha_viabilidad', 'fec_ini_ejecucion',
                           'fec_fin_ejecucion', 'ult_fec_decla_estim']) AS roles (role)
              LEFT JOIN project_days ON date_role = role
              GROUP BY role
    UNION ALL SELECT 'SIZE', 'fact_inversiones', count(*) FROM projects
    UNION ALL SELECT 'SIZE', 'dim_proyecto', count(*) FROM projects
    UNION ALL SELECT 'SIZE', 'dim_ubicacion', count(DISTINCT [ubigeo]) FROM project_universe
    UNION ALL SELECT 'SIZE', 'dim_institucion', count(DISTINCT [sector, entidad])
              FROM project_universe
    UNION ALL SELECT 'SIZE', 'dim_estructura', count(DISTINCT funcion) FROM project_universe
    UNION ALL SELECT 'SIZE', 'dim_tiempo', DATE '2036-01-01' - DATE '2000-01-01'
)
SELECT *, CASE WHEN check_name <> 'SIZE'
               THEN 100 * n / nullif((SELECT count(*) FROM projects), 0) END AS pct
FROM findings
