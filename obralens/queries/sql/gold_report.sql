-- uses: gold_master
SELECT 'CATEGORY' AS section, categoria_problema AS label, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER () AS figure
FROM gold_master WHERE categoria_problema IS NOT NULL GROUP BY categoria_problema
UNION ALL (
    SELECT 'SECTOR_MEDIAN', sector, count(*), median(brecha)
    FROM gold_master WHERE brecha BETWEEN -100 AND 100
    GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 10
)
UNION ALL
SELECT 'STALE', days::VARCHAR, count(*) FILTER (dias_sin_reporte > days) AS n,
       100 * n / nullif(count(dias_sin_reporte), 0)
FROM unnest([30, 90, 180]) AS limits (days)
LEFT JOIN gold_master ON lifecycle = 'ACTIVE' AND dias_sin_reporte >= 0
GROUP BY days
