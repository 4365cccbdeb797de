-- For each source row, its numbers, believable times and months by column name.
-- uses: source_values
SELECT dataset, row_no,
       map(list(variable), list(as_number)) AS numbers,
       map(list(variable), list(CASE WHEN year(as_time) <= 2036 THEN as_time END)) AS times,
       map(list(variable), list(as_month)) AS months
FROM source_values
GROUP BY dataset, row_no
