SELECT uniqueadid, count(*) AS n_obs, min(downloaddate) AS first_seen, max(downloaddate) AS last_seen,
       last(adstatus ORDER BY downloaddate, postdate) AS status,
       last(pageviews ORDER BY downloaddate, postdate) FILTER (pageviews IS NOT NULL) AS pageviews,
       min(downloaddate) FILTER (adstatus = 'CLOSED') AS closed_on
FROM classified_snapshots
GROUP BY uniqueadid
