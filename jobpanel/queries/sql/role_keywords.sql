WITH top AS (SELECT * FROM {{ranked_role_terms}} WHERE rank <= 30), nouns AS (
    SELECT role, list(term) AS found
    FROM top
    WHERE kind = 'word'
      AND term IN (SELECT term FROM word_lists WHERE kind = 'pos' AND label IN ('NN', 'NNS', 'NNP', 'NNPS'))
    GROUP BY role
)
SELECT top.* FROM top JOIN nouns USING (role) WHERE list_has_any(string_split(term, ' '), found)
