-- uses: project_days
SELECT date_role, year(moment)::INT AS anio, quarter(moment)::INT AS trimestre,
       count(*) AS n_projects, sum(costo_actualizado) AS total_cost, avg(brecha) AS mean_gap
FROM project_days
GROUP BY ALL
