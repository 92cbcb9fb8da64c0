SELECT uniqueid, postdate, (DATE '2018-01-01' - postdate)::INT AS age_days, urls
FROM board_index
WHERE age_days BETWEEN 0 AND 49 AND age_days % 7 = 0
