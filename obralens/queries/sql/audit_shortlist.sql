-- uses: projects
SELECT codigo_unico, departamento,
       (row_number() OVER (PARTITION BY departamento ORDER BY exposure DESC, codigo_unico))::INT
           AS place,
       entidad, costo_actualizado, brecha, exposure, semaforo_reporte
FROM (SELECT *, costo_actualizado * brecha / 100 AS exposure FROM projects)
WHERE lifecycle = 'ACTIVE' AND semaforo_brecha = 'CRITICO' AND costo_actualizado > 0
QUALIFY place <= 20
