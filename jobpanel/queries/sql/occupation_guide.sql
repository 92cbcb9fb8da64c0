WITH by_role AS (
    SELECT *, unnest(list_distinct(role_slots)) AS role,
           regexp_extract(salary, '^([0-9]{1,9})(?: to ([0-9]{1,9}))? EGP', ['low', 'high']) AS offer
    FROM {{advert_features}} SEMI JOIN {{latest_board_adverts}} USING (source, uniqueid, postdate, downloaddate)
), listed AS MATERIALIZED (
    SELECT *, unnest([newlocation, 'All']) AS place,
           list_avg([try_cast(offer.low AS BIGINT), try_cast(offer.high AS BIGINT)]) AS pay
    FROM by_role
), asked AS (
    SELECT role, place, skill, count(*) AS n
    FROM (SELECT role, place, unnest(nouns || noun_pairs) AS skill FROM listed)
    WHERE skill IN (SELECT term FROM word_lists WHERE kind = 'skill')
    GROUP BY ALL
), leading_skills AS (
    SELECT role, place, list(skill ORDER BY n DESC, skill)[:5] AS skills FROM asked GROUP BY role, place
)
SELECT role, place, count(*) AS n_adverts,
       avg(career_entry) AS entry_share, avg(min_bachelors) AS degree_share, avg(language_english) AS english_share,
       sum(num_applicants) FILTER (num_vacancies IS NOT NULL)
           / nullif(sum(num_vacancies) FILTER (num_applicants IS NOT NULL), 0) AS applicants_per_vacancy,
       count(pay) AS n_with_pay, median(pay) AS median_pay, coalesce(any_value(skills), []) AS top_skills
FROM listed LEFT JOIN leading_skills USING (role, place)
GROUP BY role, place
