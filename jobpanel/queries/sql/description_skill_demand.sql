WITH latest AS (
    SELECT * FROM {{enrich_snapshots}}
    WHERE description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniqueadid ORDER BY downloaddate DESC, postdate DESC) = 1
), adverts AS (
    SELECT jobsector, ' ' || regexp_replace(lower(min(text_en)), '[^a-z]+', ' ', 'g') || ' ' AS words,
           count(*) OVER (PARTITION BY jobsector) AS sector_adverts
    FROM latest JOIN translations ON text = description
    WHERE text_en IS NOT NULL AND jobsector <> 'Jobs Wanted' AND employtype IS DISTINCT FROM 'Job Seeker'
    GROUP BY uniqueadid, jobsector
), skills AS (
    SELECT DISTINCT term AS skill FROM word_lists WHERE kind = 'skill' AND regexp_full_match(term, '[a-z]+( [a-z]+)?')
)
SELECT jobsector, skill, count(*) AS n_adverts, sector_adverts, n_adverts / sector_adverts AS share
FROM adverts JOIN skills ON contains(words, ' ' || skill || ' ')
GROUP BY jobsector, skill, sector_adverts
