WITH live AS (
    SELECT 'board_index' AS table_name, uniqueid, postdate FROM board_index
    UNION ALL
    SELECT 'board_snapshots', uniqueid, postdate FROM board_snapshots
)
SELECT table_name, postdate, count(*) AS n_rows,
       count(*) FILTER (uniqueid IN (SELECT uniqueid FROM board_archive)) AS n_retired,
       CASE n_retired WHEN 0 THEN 'keep' WHEN n_rows THEN 'drop' ELSE 'rewrite' END AS action
FROM live GROUP BY table_name, postdate
