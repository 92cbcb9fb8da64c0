SELECT s.uniqueid,
       CASE WHEN bool_or(s.stat = 'CLOSED') THEN 'closed'
            WHEN bool_or(s.postdate = DATE '2017-11-05') THEN 'due'
            WHEN min(s.postdate) < DATE '2017-11-05' THEN 'overdue' END AS reason,
       count(*) AS n_live,
       count(*) FILTER (a.uniqueid IS NULL) AS n_archived,
       (SELECT count(*) FROM board_index i WHERE i.uniqueid = s.uniqueid) AS n_unindexed
FROM board_snapshots s LEFT JOIN board_archive a USING (uniqueid, postdate, downloaddate)
GROUP BY s.uniqueid
HAVING reason IS NOT NULL
