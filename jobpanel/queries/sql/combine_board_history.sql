SELECT * FROM {{board_rows}}
UNION ALL BY NAME
SELECT 'file' AS source, * EXCLUDE (record_id) FROM {{read_board_archives}}
