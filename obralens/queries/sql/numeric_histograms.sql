-- uses: profiled_values
WITH binned AS (
    SELECT dataset, variable, min(x) OVER alike AS lo, max(x) OVER alike AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 60 / (hi - lo)), 59) END::INT AS bin
    FROM profiled_values WHERE x IS NOT NULL
    WINDOW alike AS (PARTITION BY dataset, variable)
)
SELECT dataset, variable, bin, lo + bin * (hi - lo) / 60 AS bin_start, count(*) AS n
FROM binned
GROUP BY ALL
