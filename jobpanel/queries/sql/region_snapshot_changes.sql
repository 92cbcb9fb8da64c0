WITH counts AS (
    SELECT * FROM {{read_region_snapshots}}
    QUALIFY row_number() OVER (PARTITION BY downloaddate, region, subregion ORDER BY record_id) = 1
), dates AS (
    SELECT downloaddate, lag(downloaddate) OVER (ORDER BY downloaddate) AS previous_date
    FROM (SELECT DISTINCT downloaddate FROM counts)
    QUALIFY previous_date IS NOT NULL
)
SELECT d.downloaddate, d.previous_date, c.region, c.subregion,
       CASE WHEN count(*) = 2 THEN 'stayed'
            WHEN max(c.downloaddate) = d.downloaddate THEN 'appeared' ELSE 'vanished' END AS status,
       max(subposts) FILTER (c.downloaddate = d.previous_date) AS posts_before,
       max(subposts) FILTER (c.downloaddate = d.downloaddate) AS posts_after,
       posts_after - posts_before AS change
FROM dates d JOIN counts c ON c.downloaddate IN (d.downloaddate, d.previous_date)
GROUP BY d.downloaddate, d.previous_date, c.region, c.subregion
