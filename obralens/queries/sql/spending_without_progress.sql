-- uses: projects
SELECT codigo_unico, lifecycle, sector, devengado_acumulado, pct_ejecucion_presupuestal,
       avance_fisico,
       CASE WHEN avance_fisico IS NULL THEN 'UNREPORTED' ELSE 'LOW_PROGRESS' END AS finding,
       semaforo_brecha IN ('NORMAL', 'SIN DATO') AS missed_by_gap
FROM projects
WHERE pct_ejecucion_presupuestal >= 90 AND coalesce(avance_fisico, 0) < 10
