WITH typed AS (
    SELECT *, [try_cast(regexp_extract(replace(x, ',', ''), '^[0-9]+$') AS BIGINT) FOR x IN f] AS numbers
    FROM {{csv_fields}}
    WHERE kind = 'region_snapshot' AND len(f) = 7 AND regexp_full_match(f[1], '[0-9]{8}')
)
SELECT record_id, try_strptime(f[1], '%m%d%Y')::DATE AS downloaddate, f[2] AS region, f[3] AS freg,
       f[5] AS subregion, f[6] AS fsubreg, numbers[4] AS totalregposts, numbers[7] AS subposts
FROM typed
WHERE downloaddate IS NOT NULL AND f[2] IS NOT NULL AND f[5] IS NOT NULL
