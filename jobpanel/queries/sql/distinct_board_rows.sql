-- Each board observation once; of a key in both tables, the archived row.
SELECT * FROM {{board_rows}}
QUALIFY row_number() OVER (PARTITION BY uniqueid, postdate, downloaddate ORDER BY source) = 1
