WITH texts AS (
    SELECT postdate::VARCHAR AS postdate, educationlevel, experiencelevel, type, employtype,
           userjoinyear::VARCHAR AS userjoinyear, adstatus, i_photo::VARCHAR AS i_photo,
           i_featured::VARCHAR AS i_featured
    FROM {{enrich_snapshots}}
)
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
