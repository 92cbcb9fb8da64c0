SELECT region, subregion, jobsector, count(*) AS n_adverts, max(last_seen) AS last_seen
FROM classified_index JOIN {{advert_digest}} USING (uniqueadid)
GROUP BY ALL
