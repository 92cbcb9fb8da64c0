-- Per role of the older layout, all its words and pairs with their counts and ranks.
WITH adverts AS (SELECT * FROM {{advert_features}} WHERE source = 'legacy'), corpus AS (
    SELECT unnest(role_slots) AS role, row_id, tokens, pairs FROM adverts
), mentions AS (
    SELECT role, row_id, 'word' AS kind, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM corpus
    UNION ALL
    SELECT role, row_id, 'pair', unnest(pairs), generate_subscripts(pairs, 1) FROM corpus
)
SELECT role, kind, term, count(*) AS n,
       row_number() OVER (PARTITION BY role, kind ORDER BY count(*) DESC, min([row_id, pos]))::INT AS rank
FROM mentions
WHERE role IN (SELECT jobrole0 FROM adverts)
GROUP BY role, kind, term
