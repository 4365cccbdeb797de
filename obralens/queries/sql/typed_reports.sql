-- Each report of the feed once, cleaned and typed.
WITH texts AS (
    SELECT DISTINCT report_id, received_at,
           nullif(regexp_replace(replace(COLUMNS(* EXCLUDE (report_id, received_at)), '"', ''),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM f12b_feed
)
SELECT report_id, received_at, codigo_unico, ult_problema,
       CASE WHEN regexp_full_match(COLUMNS('^(avance|devengado)_'),
                                   '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(COLUMNS('^(avance|devengado)_') AS DOUBLE))
            THEN try_cast(COLUMNS('^(avance|devengado)_') AS DOUBLE) END,
       CASE WHEN regexp_full_match(ult_fec_decla_estim,
                                   '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND ult_fec_decla_estim BETWEEN '0001' AND '2037'
            THEN try_cast(ult_fec_decla_estim AS TIMESTAMP) END AS ult_fec_decla_estim
FROM texts
