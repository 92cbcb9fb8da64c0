SELECT description, count(*) AS n_obs, count(DISTINCT uniqueadid) AS n_adverts, count(DISTINCT userhref) AS n_posters
FROM classified_snapshots
WHERE description IS NOT NULL
GROUP BY description
