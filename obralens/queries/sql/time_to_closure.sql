-- uses: projects
WITH observed AS (
    SELECT sector AS "SECTOR", departamento AS "DEPARTAMENTO",
           printf('%04d', year(fecha_registro)) AS "ANIO",
           lifecycle = 'CLOSED' AND fec_cierre <= TIMESTAMP '2026-06-30' AS closes,
           date_sub('day', fecha_registro, if(closes, fec_cierre, TIMESTAMP '2026-06-30'))
               AS days_open
    FROM projects
    WHERE fecha_registro <= TIMESTAMP '2026-06-30'
      AND (lifecycle = 'ACTIVE' OR fec_cierre >= fecha_registro)
),
durations AS (
    SELECT axis, label, days_open,
           (sum(count(*)) OVER (PARTITION BY axis, label ORDER BY days_open DESC))::BIGINT
               AS n_at_risk,
           count(*) FILTER (closes) AS n_closed, count(*) FILTER (NOT closes) AS n_still_open
    FROM observed UNPIVOT (label FOR axis IN ("SECTOR", "DEPARTAMENTO", "ANIO"))
    GROUP BY axis, label, days_open
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY axis, label ORDER BY days_open)
              AS share_open
FROM durations
