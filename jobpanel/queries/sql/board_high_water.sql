SELECT coalesce(max(postdate), DATE '2017-12-03') AS high_water, count(*) AS n_tracked FROM board_index
