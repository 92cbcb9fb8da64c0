SELECT 'region_counts' AS table_name, count(*) AS n_rows, count(DISTINCT downloaddate) AS n_dates,
       min(downloaddate) AS first_date, max(downloaddate) AS latest_date
FROM region_counts
UNION ALL
SELECT 'sector_counts', count(*), count(DISTINCT downloaddate), min(downloaddate), max(downloaddate)
FROM sector_counts
UNION ALL
SELECT 'classified_index', count(*), count(DISTINCT postdate), min(postdate), max(postdate)
FROM classified_index
UNION ALL
SELECT 'classified_snapshots', count(*), count(DISTINCT downloaddate), min(downloaddate), max(downloaddate)
FROM classified_snapshots
UNION ALL
SELECT 'board_index', count(*), count(DISTINCT postdate), min(postdate), max(postdate)
FROM board_index
UNION ALL
SELECT 'board_snapshots', count(*), count(DISTINCT downloaddate), min(downloaddate), max(downloaddate)
FROM board_snapshots
UNION ALL
SELECT 'board_archive', count(*), count(DISTINCT downloaddate), min(downloaddate), max(downloaddate)
FROM board_archive
