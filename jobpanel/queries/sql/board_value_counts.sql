WITH texts AS (SELECT newlocation, jobrole0, jobrole1 FROM {{board_feature_table}})
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
