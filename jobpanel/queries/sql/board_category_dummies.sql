WITH adverts AS (
    SELECT * FROM {{advert_features}} WHERE source <> 'legacy'
), vocabulary AS (
    SELECT coalesce(list_sort(list_distinct(list(jobrole0))), []) AS all_roles,
           coalesce(list_sort(list_distinct(list(indtype0))), []) AS all_industries
    FROM adverts
)
SELECT source, uniqueid, postdate, downloaddate,
       CASE WHEN jobtitle IS NOT NULL
            THEN [coalesce(list_contains(role_slots, x), false)::INT FOR x IN all_roles] END AS role_flags,
       CASE WHEN jobtitle IS NOT NULL
            THEN [coalesce(list_contains(industry_slots, x), false)::INT FOR x IN all_industries] END AS industry_flags
FROM adverts, vocabulary
