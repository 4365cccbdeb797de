-- uses: detalle_cleaned
SELECT situacion, count(*) AS n, 100 * n / sum(n) OVER () AS pct,
       (row_number() OVER (ORDER BY n DESC, situacion NULLS LAST))::INT AS place
FROM detalle_cleaned
GROUP BY situacion
QUALIFY place <= 10
