-- Each project under its sector and under its region.
-- uses: projects
SELECT unnest(['SECTOR', 'DEPARTAMENTO']) AS axis, unnest([sector, departamento]) AS label,
       dias_arranque, brecha, categoria_problema
FROM projects
