-- The live and the archived board observations; a key in both tables gives two rows.
SELECT 'live' AS source, * FROM board_snapshots
UNION ALL BY NAME
SELECT 'archive' AS source, * FROM board_archive
