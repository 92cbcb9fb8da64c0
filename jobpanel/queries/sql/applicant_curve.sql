WITH kept AS (
    SELECT * FROM {{distinct_board_rows}} WHERE num_applicants IS NOT NULL AND downloaddate >= postdate
)
SELECT coalesce(visit.career_level, 'NA') AS career_level,
       ((visit.downloaddate - visit.postdate) // 7)::INT AS age_week,
       count(*) AS n_obs, avg(visit.num_applicants) AS mean_applicants,
       median(visit.num_applicants)::DOUBLE AS median_applicants, count(earlier.uniqueid) AS n_gains,
       avg(visit.num_applicants - earlier.num_applicants) AS mean_gain
FROM kept visit
LEFT JOIN kept earlier ON earlier.uniqueid = visit.uniqueid AND earlier.postdate = visit.postdate
                      AND earlier.downloaddate = visit.downloaddate - 7
GROUP BY 1, 2
