-- Each board advert's last observation with content.
SELECT * FROM {{distinct_board_rows}}
WHERE jobtitle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uniqueid, postdate ORDER BY downloaddate DESC) = 1
