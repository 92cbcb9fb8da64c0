SELECT nullif(fsubreg, '') AS fsubreg, nullif(jobsector, '') AS sector, nullif(region, '') AS region,
       nullif(subregion, '') AS subregion, 'https://classifieds.example/en/ad/' || urllinkshort AS jobpageurl
FROM classified_index
WHERE jobsector IS DISTINCT FROM 'Jobs Wanted'
