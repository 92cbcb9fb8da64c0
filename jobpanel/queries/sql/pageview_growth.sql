WITH daily AS (
    SELECT uniqueadid, downloaddate, max(pageviews) AS pageviews
    FROM classified_snapshots WHERE pageviews IS NOT NULL GROUP BY ALL
)
SELECT visit.*, earlier.downloaddate AS previous_date, visit.pageviews - earlier.pageviews AS gain,
       gain / (visit.downloaddate - earlier.downloaddate) AS gain_per_day
FROM daily visit
ASOF LEFT JOIN daily earlier ON visit.uniqueadid = earlier.uniqueadid AND visit.downloaddate > earlier.downloaddate
