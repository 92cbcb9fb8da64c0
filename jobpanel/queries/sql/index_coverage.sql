WITH latest AS (
    SELECT region, subregion, sector, max(downloaddate) AS counted_on, arg_max(totalposts, downloaddate) AS site_posts
    FROM sector_counts
    WHERE totalposts IS NOT NULL
    GROUP BY region, subregion, sector
)
SELECT l.region, l.subregion, l.sector, counted_on, site_posts, count(i.uniqueadid) AS indexed_posts,
       indexed_posts / nullif(site_posts, 0) AS coverage
FROM latest l
LEFT JOIN classified_index i ON i.region = l.region AND i.subregion = l.subregion AND i.jobsector = l.sector
                            AND i.postdate BETWEEN counted_on - 90 AND counted_on
GROUP BY l.region, l.subregion, l.sector, counted_on, site_posts
