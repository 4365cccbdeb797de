-- uses: valid_reports
SELECT codigo_unico, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY codigo_unico ORDER BY received_at) AS resumed_at,
       date_sub('day', received_at, coalesce(resumed_at, TIMESTAMP '2026-06-30')) AS days_silent
FROM (SELECT DISTINCT codigo_unico, received_at FROM valid_reports
      WHERE received_at <= TIMESTAMP '2026-06-30')
QUALIFY days_silent > 90
