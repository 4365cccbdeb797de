-- uses: detalle_cleaned
SELECT tipo_inversion, tiene_avan_fisico, count(*) AS n, 100 * n / sum(n) OVER () AS pct
FROM detalle_cleaned
GROUP BY tipo_inversion, tiene_avan_fisico
