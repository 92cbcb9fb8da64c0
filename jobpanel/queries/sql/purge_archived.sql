WITH live AS (
    SELECT uniqueid, postdate, count(*) AS n, max(downloaddate) AS last_seen FROM board_snapshots GROUP BY ALL
), adverts AS (
    SELECT uniqueid, postdate, i.uniqueid IS NOT NULL AS in_index, coalesce(n, 0) AS n_live, last_seen
    FROM board_index i FULL JOIN live USING (uniqueid, postdate)
)
SELECT * FROM adverts ANTI JOIN board_archive USING (uniqueid)
