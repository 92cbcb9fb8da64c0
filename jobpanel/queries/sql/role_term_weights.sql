SELECT role,
       CASE WHEN contains(role, 'Hospitality') THEN 'Hospitality, Hotels, Food'
            ELSE replace(role, '/', ' and ') END AS label,
       term, n, rank, n / max(n) OVER (PARTITION BY role) AS weight
FROM {{ranked_role_terms}}
WHERE kind = 'word' AND rank <= 100
