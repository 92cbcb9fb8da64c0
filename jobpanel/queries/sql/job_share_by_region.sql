WITH jobs AS (
    SELECT downloaddate, region, sum(totalposts) AS jobs, sum(totalposts) FILTER (sector = 'Jobs Wanted') AS seekers
    FROM sector_counts GROUP BY ALL
)
SELECT downloaddate, region, count(*) AS n_subregions, max(totalregposts) AS region_posts,
       sum(subposts)::BIGINT AS subregion_posts, coalesce(max(jobs), 0)::BIGINT AS job_posts,
       coalesce(max(seekers), 0)::BIGINT AS seeker_posts, job_posts / nullif(region_posts, 0) AS job_share
FROM region_counts LEFT JOIN jobs USING (downloaddate, region)
GROUP BY downloaddate, region
