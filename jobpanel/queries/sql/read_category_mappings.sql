SELECT kind, term, arg_max(label, entry_id) AS category, count(*) AS n_entries,
       count(DISTINCT label) > 1 AS conflicting
FROM word_lists
WHERE kind IN ('role', 'industry') AND label IS NOT NULL
GROUP BY kind, term
