WITH by_role AS (
    SELECT unnest(list_distinct(role_slots)) AS role, nouns || noun_pairs AS terms
    FROM {{advert_features}} SEMI JOIN {{latest_board_adverts}} USING (source, uniqueid, postdate, downloaddate)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY role) AS role_adverts FROM by_role
)
SELECT role, skill, count(*) AS n_adverts, role_adverts, n_adverts / role_adverts AS share
FROM (SELECT role, role_adverts, unnest(terms) AS skill FROM sized)
WHERE skill IN (SELECT term FROM word_lists WHERE kind = 'skill')
GROUP BY role, skill, role_adverts
