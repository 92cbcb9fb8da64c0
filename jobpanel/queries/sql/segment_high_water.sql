SELECT segment.region, segment.subregion, segment.sector,
       coalesce(max(s.downloaddate), DATE '2017-12-02') AS high_water, max(s.downloaddate) IS NULL AS is_default
FROM (SELECT DISTINCT region, subregion, sector FROM sector_counts) segment
LEFT JOIN classified_index i
       ON i.region = segment.region AND i.subregion = segment.subregion AND i.jobsector = segment.sector
LEFT JOIN classified_snapshots s ON s.uniqueadid = i.uniqueadid
GROUP BY ALL
