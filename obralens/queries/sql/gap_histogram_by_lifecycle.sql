-- uses: gold_master
SELECT lifecycle, bin, bin * 200 / 60 - 100 AS bin_start, count(*) AS n
FROM (SELECT lifecycle, least(floor((brecha + 100) * 60 / 200), 59)::INT AS bin
      FROM gold_master WHERE brecha BETWEEN -100 AND 100)
GROUP BY lifecycle, bin
