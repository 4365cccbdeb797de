-- uses: projects
SELECT codigo_unico, sector, dias_planificados,
       date_sub('day', fec_fin_ejecucion, TIMESTAMP '2026-06-30') AS days_overdue,
       days_overdue / dias_planificados AS overrun_ratio, avance_fisico, semaforo_reporte
FROM projects
WHERE lifecycle = 'ACTIVE' AND dias_planificados >= 1 AND fec_fin_ejecucion < TIMESTAMP '2026-06-30'
  AND coalesce(avance_fisico, 0) < 100
