WITH english AS (SELECT text, min(text_en) AS text_en FROM translations GROUP BY text)
SELECT downloaddate, uniqueadid, postdate, t.text_en AS title_en, d.text_en AS description_en,
       CASE WHEN description IS NULL THEN NULL WHEN d.text_en IS NULL THEN 'AR' ELSE 'EN' END AS textlanguage
FROM classified_snapshots LEFT JOIN english t ON t.text = title LEFT JOIN english d ON d.text = description
