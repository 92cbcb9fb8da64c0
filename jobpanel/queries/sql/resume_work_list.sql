SELECT row_number() OVER (
           ORDER BY region, subregion, sector, freg NULLS FIRST, fsubreg NULLS FIRST, urlregsector NULLS FIRST
       ) - 1 AS "position", *
FROM {{changed_segments}}
QUALIFY "position" >= 3
