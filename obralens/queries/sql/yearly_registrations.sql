-- uses: projects
SELECT lifecycle, anio, n_projects,
       avg(n_projects) FILTER (anio < 2018) OVER (PARTITION BY lifecycle) AS baseline,
       n_projects / baseline AS growth
FROM (SELECT lifecycle, year(fecha_registro)::INT AS anio, count(*) AS n_projects
      FROM projects WHERE anio BETWEEN 2000 AND 2035 GROUP BY ALL)
