WITH fits AS (
    SELECT region, subregion, sector, count(*) AS n_days,
           regr_intercept(totalposts, downloaddate - DATE '2018-01-01') AS a,
           regr_slope(totalposts, downloaddate - DATE '2018-01-01') AS b
    FROM sector_counts
    WHERE totalposts IS NOT NULL
    GROUP BY ALL
    HAVING n_days >= 3
)
SELECT region, subregion, sector, n_days, if(abs(a) < 1e-9, 0, a) AS level, if(abs(b) < 1e-9, 0, b) AS slope,
       if(abs(a + 7 * b) < 1e-9, 0, a + 7 * b) AS forecast
FROM fits
