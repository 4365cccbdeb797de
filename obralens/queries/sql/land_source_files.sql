WITH attempts AS (
    SELECT fetch_id, dataset, file_name, fetched_at,
           coalesce(sum(strlen(record_text) + 1) FILTER (record_text <> ''), 0)::BIGINT AS n_bytes
    FROM csv_records
    GROUP BY ALL
),
judged AS (
    SELECT fetch_id, dataset, file_name,
           CASE WHEN max(n_bytes) OVER earlier > 0 THEN 'SKIPPED'
                WHEN n_bytes = 0 THEN 'EMPTY'
                ELSE 'LANDED' END AS outcome,
           n_bytes
    FROM attempts
    WINDOW earlier AS (PARTITION BY dataset, file_name ORDER BY fetched_at, fetch_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, max(CASE WHEN outcome = 'LANDED' THEN n_bytes ELSE 0 END)
              OVER (PARTITION BY dataset, file_name) AS landed_bytes
FROM judged
