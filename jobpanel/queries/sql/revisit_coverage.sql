WITH visits AS (
    SELECT DISTINCT uniqueadid, postdate + 7 * week::INT AS visit_date FROM classified_index, range(14) t(week)
), due AS (
    SELECT visit_date, EXISTS (
        FROM classified_snapshots s WHERE s.uniqueadid = v.uniqueadid AND s.downloaddate = v.visit_date
    ) AS observed
    FROM visits v
    WHERE visit_date <= DATE '2017-12-31' AND NOT EXISTS (
        FROM classified_snapshots s
        WHERE s.uniqueadid = v.uniqueadid AND s.adstatus = 'CLOSED' AND s.downloaddate < v.visit_date
    )
)
SELECT visit_date, count(*) AS n_due, count(*) FILTER (observed) AS n_observed, n_observed / n_due AS coverage
FROM due
GROUP BY visit_date
