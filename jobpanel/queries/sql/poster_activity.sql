WITH posters AS (
    SELECT userhref, count(*) AS n_obs, count(DISTINCT uniqueadid) AS n_adverts,
           count(DISTINCT description) AS n_descriptions, count(DISTINCT jobsector) AS n_sectors,
           min(postdate) AS first_post, max(postdate) AS last_post
    FROM {{enrich_snapshots}}
    WHERE userhref IS NOT NULL
    GROUP BY userhref
)
SELECT *, n_adverts / sum(n_adverts) OVER () AS share, rank() OVER (ORDER BY n_adverts DESC) AS rank FROM posters
