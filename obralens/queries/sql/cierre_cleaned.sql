-- The list of closed projects without quotes and outer white space; what is then empty is null.
SELECT row_no,
       nullif(regexp_replace(replace(COLUMNS(* EXCLUDE row_no), '"', ''),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
FROM cierre
