-- uses: profiled_values
WITH boxes AS (
    SELECT dataset, variable, count(x) AS n, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM profiled_values WHERE x IS NOT NULL GROUP BY dataset, variable
),
counts AS (
    SELECT dataset, variable, count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_outliers,
           count(*) FILTER (x < 0) AS n_negative, count(*) FILTER (x > 100) AS n_over_100
    FROM profiled_values JOIN boxes USING (dataset, variable) GROUP BY dataset, variable
)
SELECT boxes.*, n_outliers, 100 * n_outliers / n AS pct_outliers, n_negative, n_over_100
FROM boxes JOIN counts USING (dataset, variable)
