WITH uses AS (
    SELECT title AS text, true AS is_title, downloaddate FROM classified_snapshots
    UNION ALL
    SELECT description, false, downloaddate FROM classified_snapshots
)
SELECT text, count(*) FILTER (is_title) AS n_titles, count(*) FILTER (NOT is_title) AS n_descriptions,
       min(downloaddate) AS first_seen
FROM uses ANTI JOIN (FROM translations WHERE text_en IS NOT NULL) USING (text)
WHERE text <> ''
GROUP BY text
