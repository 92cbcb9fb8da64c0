SELECT DISTINCT later.region, later.freg, later.subregion, later.fsubreg, later.sector, later.urlregsector
FROM sector_counts later JOIN sector_counts earlier USING (region, subregion, sector)
WHERE earlier.downloaddate = later.downloaddate - 2
  AND later.totalposts <> earlier.totalposts
  AND later.downloaddate >= (SELECT max(downloaddate) - 5 FROM sector_counts)
