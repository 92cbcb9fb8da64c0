SELECT downloaddate, downloadtime, NULL::VARCHAR AS region, NULL::VARCHAR AS freg, NULL::VARCHAR AS subregion,
       NULL::VARCHAR AS fsubreg, NULL::VARCHAR AS jobsector, * EXCLUDE (downloaddate, downloadtime)
FROM classified_snapshots
