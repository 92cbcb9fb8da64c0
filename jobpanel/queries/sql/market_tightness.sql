WITH states AS (
    SELECT * FROM classified_snapshots
    QUALIFY row_number() OVER (PARTITION BY uniqueadid ORDER BY downloaddate DESC, postdate DESC) = 1
), listings AS (
    SELECT * FROM classified_index QUALIFY row_number() OVER (PARTITION BY uniqueadid ORDER BY postdate DESC) = 1
), adverts AS (
    SELECT region, subregion, coalesce(jobsector = 'Jobs Wanted' OR employtype = 'Job Seeker', false) AS seeks
    FROM states JOIN listings USING (uniqueadid)
    WHERE adstatus = 'OPEN' AND region IS NOT NULL AND subregion IS NOT NULL
)
SELECT region, subregion, count(*) FILTER (NOT seeks) AS n_vacancies, count(*) FILTER (seeks) AS n_seekers,
       n_vacancies / nullif(n_seekers, 0) AS tightness
FROM adverts
GROUP BY region, subregion
