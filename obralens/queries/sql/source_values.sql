-- Every cleaned value of the three sources, with the number, time or month that it stands for.
-- uses: detalle_cleaned, cierre_cleaned, f12b_cleaned
WITH cells AS (
    SELECT 'detalle' AS dataset, *
    FROM detalle_cleaned UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'cierre', *
    FROM cierre_cleaned UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'f12b', *
    FROM f12b_cleaned UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT *,
       CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND value >= '0001'
            THEN try_cast(value AS TIMESTAMP) END AS as_time,
       CASE WHEN regexp_full_match(value, '\d{6}') AND value >= '0001'
            THEN try_cast(value[1:4] || '-' || value[5:6] || '-01' AS DATE) END AS as_month
FROM cells
