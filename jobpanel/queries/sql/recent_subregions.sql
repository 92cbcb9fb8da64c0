SELECT DISTINCT region, freg, subregion, fsubreg,
       'https://classifieds.example/en/jobs-services/' || fsubreg || '/' AS menu_url
FROM region_counts
WHERE downloaddate >= DATE '2017-12-30'
