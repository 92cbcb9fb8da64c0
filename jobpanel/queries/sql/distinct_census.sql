SELECT 'region_counts' AS table_name, 'downloaddate' AS measure, count(*) AS n_distinct
FROM (SELECT DISTINCT downloaddate FROM region_counts)
UNION ALL
SELECT 'sector_counts', 'downloaddate', count(*) FROM (SELECT DISTINCT downloaddate FROM sector_counts)
UNION ALL
SELECT 'sector_counts', 'sector', count(*) FROM (SELECT DISTINCT sector FROM sector_counts)
UNION ALL
SELECT 'sector_counts', 'fsubreg', count(*) FROM (SELECT DISTINCT fsubreg FROM sector_counts)
UNION ALL
SELECT 'sector_counts', 'segment', count(*)
FROM (SELECT DISTINCT region, freg, subregion, fsubreg, sector, urlregsector FROM sector_counts)
UNION ALL
SELECT 'classified_snapshots', 'uniqueadid', count(*) FROM (SELECT DISTINCT uniqueadid FROM classified_snapshots)
