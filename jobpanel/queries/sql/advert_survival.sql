WITH starts AS (
    SELECT uniqueadid, jobsector, postdate AS started FROM classified_index
    QUALIFY row_number() OVER (PARTITION BY uniqueadid ORDER BY postdate) = 1
), lives AS (
    SELECT jobsector, min(downloaddate) FILTER (adstatus = 'CLOSED') AS closed_on,
           (coalesce(closed_on, max(downloaddate)) - started)::INT AS age_days
    FROM starts JOIN classified_snapshots USING (uniqueadid)
    WHERE downloaddate >= started AND jobsector IS NOT NULL
    GROUP BY uniqueadid, jobsector, started
), endings AS (
    SELECT jobsector, age_days,
           (sum(count(*)) OVER (PARTITION BY jobsector ORDER BY age_days DESC))::BIGINT AS n_at_risk,
           count(closed_on) AS n_closed, count(*) - count(closed_on) AS n_censored
    FROM lives
    GROUP BY jobsector, age_days
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY jobsector ORDER BY age_days) AS survival FROM endings
