-- uses: typed_reports
SELECT date_trunc('month', received_at)::DATE AS month_start,
       CASE WHEN codigo_unico IS NULL THEN 'NO_CODE'
            WHEN ult_fec_decla_estim IS NULL THEN 'NO_TIME'
            WHEN ult_fec_decla_estim > received_at THEN 'DECLARED_AFTER_RECEIPT'
            ELSE 'VALID' END AS verdict,
       count(DISTINCT report_id) AS n_reports, count(*) - n_reports AS n_redeliveries
FROM typed_reports JOIN (SELECT report_id FROM f12b_feed) USING (report_id)
GROUP BY month_start, verdict
