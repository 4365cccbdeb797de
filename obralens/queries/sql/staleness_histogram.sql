-- uses: gold_master
SELECT bin, bin * 12.5::DOUBLE AS bin_start, count(*) AS n
FROM (SELECT least(floor(least(dias_sin_reporte, 1000) / 12.5), 79)::INT AS bin
      FROM gold_master WHERE lifecycle = 'ACTIVE' AND dias_sin_reporte >= 0)
GROUP BY bin
