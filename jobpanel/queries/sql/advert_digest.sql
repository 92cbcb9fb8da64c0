WITH observed AS (
    SELECT uniqueadid, count(*) AS n, min(postdate) AS first_posted, max(downloaddate) AS last_seen,
           count(*) FILTER (adstatus = 'CLOSED') AS n_closed
    FROM classified_snapshots GROUP BY ALL
), listed AS (
    SELECT uniqueadid, count(*) AS n_segments
    FROM (SELECT DISTINCT uniqueadid, region, subregion, jobsector FROM classified_index) GROUP BY ALL
)
SELECT uniqueadid, coalesce(n, 0) AS n_observations, first_posted, last_seen, coalesce(n_closed, 0) > 0 AS closed,
       coalesce(n_segments, 0)::INT AS n_segments
FROM observed FULL JOIN listed USING (uniqueadid)
