WITH adverts AS (SELECT * FROM {{content_tokens}}), mentions AS (
    SELECT source, uniqueid, postdate, downloaddate, 'word' AS kind, unnest(tokens) AS term FROM adverts
    UNION ALL
    SELECT source, uniqueid, postdate, downloaddate, 'pair', unnest(pairs) FROM adverts
)
SELECT kind, term, count(*) AS n, count(DISTINCT (source, uniqueid, postdate, downloaddate)) AS n_obs,
       count(DISTINCT uniqueid) AS n_adverts, min(downloaddate) AS first_seen
FROM mentions
GROUP BY kind, term
