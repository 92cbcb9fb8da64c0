SELECT downloaddate, uniqueadid AS id, 'https://classifieds.example/en/ad/' || urllinkshort AS url, postdate,
       nullif(jobsector, '') AS sector, nullif(region, '') AS region, nullif(subregion, '') AS subregion,
       nullif(description, '') AS jobcontent, pageviews AS num_views, nullif(experiencelevel, '') AS explevel,
       nullif(employtype, '') AS emptype, nullif(educationlevel, '') AS educlevel,
       nullif(type, '') AS employertype, compensation
FROM classified_snapshots LEFT JOIN classified_index USING (uniqueadid, postdate)
