WITH features AS MATERIALIZED (
    SELECT * EXCLUDE (source, uniqueid, postdate) FROM {{board_feature_table}}
), texts AS (
    SELECT downloaddate, COLUMNS(* EXCLUDE (downloaddate))::VARCHAR AS '\0' FROM features
), cells AS (
    SELECT downloaddate, variable, value
    FROM texts UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (downloaddate))))
    UNION ALL
    SELECT downloaddate, 'role:' || x,
           CASE WHEN fulltime IS NOT NULL THEN list_contains([jobrole0, jobrole1, jobrole2], x)::INT::VARCHAR END
    FROM features, (SELECT DISTINCT jobrole0 AS x FROM features WHERE jobrole0 IS NOT NULL)
    UNION ALL
    SELECT downloaddate, 'industry:' || x,
           CASE WHEN fulltime IS NOT NULL THEN list_contains([indtype0, indtype1, indtype2], x)::INT::VARCHAR END
    FROM features, (SELECT DISTINCT indtype0 AS x FROM features WHERE indtype0 IS NOT NULL)
), sized AS (
    SELECT *, CASE WHEN NOT regexp_full_match(variable, 'stat|address|newlocation|jobrole.|indtype.|clean_requirements')
                   THEN try_cast(value AS DOUBLE) END AS size
    FROM cells
)
SELECT downloaddate, variable, count(value) AS non_null, avg(size) AS mean, stddev_samp(size) AS std
FROM sized
GROUP BY downloaddate, variable
