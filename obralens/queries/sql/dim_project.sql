-- uses: projects
SELECT codigo_unico, estado, situacion, lifecycle, expediente_tecnico, tiene_f8, tiene_f12b,
       tiene_avan_fisico, culminada, informe_cierre, categoria_problema, ult_problema,
       ult_estado_situacional
FROM projects
