-- Every value of the seven tables with its day: whether it is present, and its size if it is an integer.
WITH stored AS (
    SELECT 'region_counts' AS table_name, downloaddate AS day, to_json(t) AS fields FROM region_counts t
    UNION ALL SELECT 'sector_counts', downloaddate, to_json(t) FROM sector_counts t
    UNION ALL SELECT 'classified_index', postdate, to_json(t) FROM classified_index t
    UNION ALL SELECT 'classified_snapshots', downloaddate, to_json(t) FROM classified_snapshots t
    UNION ALL SELECT 'board_index', postdate, to_json(t) FROM board_index t
    UNION ALL SELECT 'board_snapshots', downloaddate, to_json(t) FROM board_snapshots t
    UNION ALL SELECT 'board_archive', downloaddate, to_json(t) FROM board_archive t
)
SELECT table_name, day, cell.key AS column_name, cell.type <> 'NULL' AS present,
       CASE WHEN cell.type IN ('BIGINT', 'UBIGINT') THEN cell.value::DOUBLE END AS size
FROM stored, json_each(fields) AS cell
