-- uses: project_universe
WITH cells AS (
    SELECT lifecycle, row_no, attribute, value,
           CASE WHEN attribute = 'nivel' THEN 'dim_institucion'
                WHEN attribute IN ('tipo_inversion', 'marco') THEN 'dim_estructura'
                ELSE 'dim_ubicacion' END AS dimension,
           CASE dimension WHEN 'dim_institucion' THEN [sector, entidad]
                          WHEN 'dim_estructura' THEN [funcion]
                          ELSE [ubigeo] END AS member
    FROM (SELECT * REPLACE ((latitud + 0.0)::TEXT AS latitud, (longitud + 0.0)::TEXT AS longitud)
          FROM project_universe
          UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        departamento, provincia, distrito, latitud, longitud, nivel, tipo_inversion, marco))
),
judged AS (
    SELECT dimension, attribute, CASE WHEN row_no IS NOT NULL THEN member END AS known,
           value IS DISTINCT FROM first_value(value) OVER (
               PARTITION BY attribute, member ORDER BY lifecycle, row_no) AS differs
    FROM cells
)
SELECT dimension, attribute, count(DISTINCT known) AS n_members,
       count(DISTINCT known) FILTER (differs) AS n_conflicting,
       count(known) FILTER (differs) AS n_misdescribed
FROM judged
GROUP BY dimension, attribute
