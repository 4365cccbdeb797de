-- uses: text_words, residual_texts
WITH texts AS (SELECT * FROM text_words WHERE text IN (SELECT ult_problema FROM f12b_cleaned)),
vocabulary AS (SELECT DISTINCT unnest(words) AS word FROM texts),
uses AS (
    SELECT text AS ult_problema, word
    FROM (SELECT DISTINCT text, lower(text) AS lowered FROM texts)
    JOIN vocabulary ON contains(lowered, word)
),
labelled AS (
    SELECT DISTINCT ult_problema, categoria_problema
    FROM f12b_cleaned JOIN problem_keyword_category USING (row_no)
    WHERE categoria_problema IS NOT NULL
),
shares AS (
    SELECT word, categoria_problema, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_labelled,
           count(*) / n_labelled AS precision
    FROM uses JOIN labelled USING (ult_problema)
    GROUP BY word, categoria_problema
),
gains AS (
    SELECT word, sum(n)::BIGINT AS n_gained
    FROM uses JOIN residual_texts USING (ult_problema) GROUP BY word
)
SELECT *, (row_number() OVER (
              PARTITION BY categoria_problema ORDER BY n_gained DESC, word))::INT AS place
FROM shares JOIN gains USING (word)
WHERE n_labelled >= 5 AND precision >= 0.8
QUALIFY place <= 10
