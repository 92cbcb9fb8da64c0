SELECT s.*, i.region, i.subregion, i.jobsector, i.i_photo, i.i_featured
FROM classified_snapshots s LEFT JOIN classified_index i USING (uniqueadid, postdate)
