-- uses: missing_profile, numeric_outliers, date_anomalies, key_overlap
SELECT dataset, variable, 'MISSING' AS issue, n_missing AS n,
       CASE WHEN coalesce(pct_missing, 0) = 0 THEN 'Sin acción'
            WHEN pct_missing < 20 THEN 'Conservar nulo'
            WHEN pct_missing < 50 THEN 'Marcar columna, sin imputación'
            ELSE 'Estructuralmente disperso, solo marcar' END AS strategy
FROM missing_profile WHERE place <= 25
UNION ALL
SELECT dataset, variable, 'OUTLIERS', n_outliers,
       CASE WHEN variable IN ('avance_fisico', 'avance_ejecucion') THEN 'Limitar a 100'
            WHEN variable IN ('costo_actualizado', 'monto_viable', 'devengado_acumulado',
                              'deven_acumul_anio_ant') THEN 'Conservar (proyectos de alto valor)'
            ELSE 'Conservar por defecto' END
FROM numeric_outliers
UNION ALL
SELECT 'detalle', variable, issue, n,
       CASE issue WHEN 'FUTURE' THEN 'Anular en Silver' ELSE 'Marcar como INCONSISTENTE en Gold' END
FROM date_anomalies WHERE n > 0
UNION ALL
SELECT code_set, 'codigo_unico', 'FEW_SHARED', n_codes, 'Usar F12B como puente'
FROM key_overlap WHERE code_set = 'detalle_cierre' AND n_codes < 10
