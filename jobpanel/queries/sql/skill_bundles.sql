-- Every set of every advert's skills is listed, which suits small tables only.
WITH RECURSIVE by_role AS MATERIALIZED (
    SELECT uniqueid, postdate, unnest(list_distinct(role_slots)) AS role, nouns || noun_pairs AS terms
    FROM {{advert_features}} SEMI JOIN {{latest_board_adverts}} USING (source, uniqueid, postdate, downloaddate)
), asked AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY role, skill) / role_adverts AS own_share
    FROM (
        SELECT uniqueid, postdate, role, role_adverts, unnest(terms) AS skill
        FROM (SELECT *, count(*) OVER (PARTITION BY role) AS role_adverts FROM by_role)
    )
    WHERE skill IN (SELECT term FROM word_lists WHERE kind = 'skill')
), sets(uniqueid, postdate, role, role_adverts, skills, chance) AS (
    SELECT uniqueid, postdate, role, role_adverts, [skill], own_share FROM asked
    UNION ALL
    SELECT uniqueid, postdate, role, role_adverts, list_append(skills, skill), chance * own_share
    FROM sets JOIN asked USING (uniqueid, postdate, role, role_adverts)
    WHERE skill > skills[-1]
)
SELECT role, array_to_string(skills, '>') AS bundle, len(skills)::INT AS n_skills, count(*) AS n_adverts, role_adverts,
       n_adverts / role_adverts AS share, share / min(chance) AS lift
FROM sets
WHERE len(skills) > 1
GROUP BY role, skills, role_adverts
HAVING n_adverts >= 2 AND 100 * n_adverts >= role_adverts
