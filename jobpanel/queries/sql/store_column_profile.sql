SELECT table_name, day AS profile_date, column_name,
       count(*) AS n_rows, count(*) FILTER (present) AS non_null, avg(size) AS mean
FROM {{stored_cells}}
GROUP BY ALL
