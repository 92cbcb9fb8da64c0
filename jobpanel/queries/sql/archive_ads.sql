SELECT *, 'stored' AS origin FROM board_archive
UNION ALL
SELECT *, 'new' FROM board_snapshots ANTI JOIN board_archive USING (uniqueid, postdate, downloaddate)
WHERE uniqueid IN (SELECT uniqueid FROM board_snapshots WHERE stat = 'CLOSED' OR postdate = DATE '2017-11-05')
