-- uses: residual_texts
SELECT *, (row_number() OVER (ORDER BY n DESC, ult_problema))::INT AS place
FROM residual_texts
QUALIFY place <= 2000
