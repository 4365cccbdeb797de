-- uses: projects
WITH finished AS (
    SELECT funcion, rango_costo, date_sub('day', inicio_ejec_fisica, culmina_ejec_fisica) AS took
    FROM projects WHERE lifecycle = 'CLOSED' AND took >= 1
), peers AS (
    SELECT funcion, rango_costo, count(*) AS n, quantile_cont(took, [0.1, 0.5, 0.9]) AS usual
    FROM finished GROUP BY ALL
)
SELECT codigo_unico, funcion, rango_costo, dias_planificados, coalesce(n, 0) AS n_peers,
       usual[2] AS peer_median_days,
       CASE WHEN n_peers < 20 THEN 'TOO_FEW_PEERS'
            WHEN dias_planificados < usual[1] THEN 'OPTIMISTIC'
            WHEN dias_planificados > usual[3] THEN 'INFLATED'
            ELSE 'USUAL' END AS verdict
FROM projects LEFT JOIN peers USING (funcion, rango_costo)
WHERE lifecycle = 'ACTIVE' AND dias_planificados >= 1
