-- Every board observation and every advert of the older layout (source 'legacy'), with all its features.
WITH lists AS (
    SELECT coalesce(list(term) FILTER (kind = 'stop'), []) AS stop_words,
           coalesce(list(term) FILTER (kind = 'skill' AND label = 'soft'), []) AS soft,
           coalesce(list(term) FILTER (kind = 'skill' AND label = 'hard'), []) AS hard
    FROM word_lists
), mappings AS (
    SELECT map_from_entries(list((term, category)) FILTER (kind = 'role')) AS role_of,
           map_from_entries(list((term, category)) FILTER (kind = 'industry')) AS industry_of
    FROM {{read_category_mappings}}
), adverts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT * FROM {{board_rows}}
        UNION ALL BY NAME
        SELECT 'legacy' AS source, '' AS jobtitle, * FROM {{read_legacy_jobs}}
    )
), prepared AS MATERIALIZED (
    SELECT adverts.*,
           [coalesce(role_of[x], x) FOR x IN [nullif(trim(y, ' []'''), '') FOR y IN roles[:3]]] AS role_slots,
           [coalesce(industry_of[x], x) FOR x IN [nullif(trim(y, ' []'''), '') FOR y IN industries[:3]]]
               AS industry_slots,
           trim(location, '''') || CASE WHEN contains(location, 'Egypt') THEN '' ELSE ', Egypt' END AS address,
           regexp_extract(experience_needed, '^([0-9]{1,9}) to ([0-9]{1,9}) years', ['low', 'high']) AS span,
           regexp_extract(experience_needed, '^(More than |Less than |)([0-9]{1,9}) years', ['side', 'years']) AS bound,
           coalesce(array_to_string([
               x.regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                .regexp_replace('^b[''"]', '')
                .regexp_replace('\\x[0-9a-fA-F]{2}', '', 'g')
                .regexp_replace('\p{Nd}', '', 'g')
                .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g')
                .translate('"''-()[];.', '')
                .regexp_replace('bs/ba|university|bachelors|masters', 'bachelor', 'g')
                .regexp_replace('\pL+', '(\0)', 'g')
                .replace('(leaders)', 'leadership')
                .replace('(ms)', 'microsoft')
                .translate('()', '')
                .replace('good looking', 'good-looking')
                .replace('hard working', 'hard-working')
                .replace('attention to detail', 'attention-to-detail')
                .replace('\', '')
               FOR x IN requirements IF x IS NOT NULL], ' '), '') AS clean_requirements
    FROM adverts, mappings
    WHERE jobtitle IS NOT NULL
), tokenised AS MATERIALIZED (
    SELECT *, [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))] AS pairs FROM (
        SELECT row_no,
               [x FOR x IN string_split(clean_requirements, ' ')
                IF length(x) >= 4 AND NOT list_contains(stop_words, x)] AS tokens
        FROM prepared, lists
    )
), ranked AS (
    SELECT row_no, is_pair, term,
           row_number() OVER (PARTITION BY row_no, is_pair ORDER BY count(*) DESC, min(pos)) AS rank
    FROM (
        SELECT row_no, false AS is_pair, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM tokenised
        UNION ALL
        SELECT row_no, true, unnest(pairs), generate_subscripts(pairs, 1) FROM tokenised
    )
    GROUP BY row_no, is_pair, term
    QUALIFY rank <= 30
), top_nouns AS (
    SELECT row_no, list(term ORDER BY rank) AS found
    FROM ranked
    WHERE NOT is_pair
      AND term IN (SELECT term FROM word_lists WHERE kind = 'pos' AND label IN ('NN', 'NNS', 'NNP', 'NNPS'))
    GROUP BY row_no
), top_pairs AS (
    SELECT row_no, list(term ORDER BY rank) AS found
    FROM ranked JOIN top_nouns USING (row_no)
    WHERE is_pair AND list_has_any(string_split(term, ' '), top_nouns.found)
    GROUP BY row_no
), features AS (
    SELECT row_no,
           coalesce(contains(company, 'Confidential Company'), false)::INT AS no_company_identity,
           coalesce(contains(job_type, 'Full Time'), false)::INT AS fulltime,
           coalesce(contains(job_type, 'Part Time'), false)::INT AS parttime,
           coalesce(contains(job_type, 'Contract'), false)::INT AS contract,
           coalesce(contains(gender, 'Females'), false)::INT AS gender_female,
           coalesce(contains(gender, 'Males'), false)::INT AS gender_male,
           coalesce(list_bool_or([contains(x, 'English') FOR x IN languages]), false)::INT AS language_english,
           coalesce(list_bool_or([contains(x, 'Arabic') FOR x IN languages]), false)::INT AS language_arabic,
           coalesce(education_level <> 'NA' AND NOT contains(education_level, 'Some Schooling at least'),
                    false)::INT AS min_bachelors,
           coalesce(travel_frequency <> 'NA', false)::INT AS some_travel,
           coalesce(career_level IN ('Manager', 'Senior Management (e.g. VP, CEO)'), false)::INT AS career_manager,
           coalesce(career_level IN ('Entry Level', 'Student'), false)::INT AS career_entry,
           coalesce(len(requirements), 0)::INT AS requirements_num,
           coalesce(list_bool_or([contains(x, 'bachelor') FOR x IN requirements]), false)::INT
               AS requirement_bachelor,
           CASE WHEN span.low <> '' THEN span.low
                WHEN bound.years <> '' AND bound.side <> 'Less than ' THEN bound.years
                ELSE '0' END::INT AS experience_min,
           CASE WHEN span.high <> '' THEN span.high
                WHEN bound.years <> '' AND bound.side <> 'More than ' THEN bound.years
                ELSE '30' END::INT AS experience_max,
           coalesce(try_cast(regexp_extract(vacancies, '^([0-9]{1,9}) open position', 1) AS INT), 1)
               AS open_positions,
           address,
           coalesce([x FOR x IN ['Alexandria', 'Assuit', 'Cairo', 'Gharbia', 'Giza', 'Ismailia', 'Kafr Alsheikh',
                                 'Matruh', 'Monufya', 'Port Said', 'Sharqia', 'Qalubia']
                     IF contains(address, x)][-1], 'Other') AS newlocation,
           (newlocation = 'Cairo')::INT AS cairo,
           (newlocation = 'Giza')::INT AS giza,
           (newlocation = 'Alexandria')::INT AS alexandria,
           1 - cairo - giza - alexandria AS other_region,
           role_slots[1] AS jobrole0, role_slots[2] AS jobrole1, role_slots[3] AS jobrole2,
           industry_slots[1] AS indtype0, industry_slots[2] AS indtype1, industry_slots[3] AS indtype2,
           role_slots, industry_slots, clean_requirements, tokens, pairs,
           coalesce(top_nouns.found, []) AS nouns,
           coalesce(top_pairs.found, []) AS noun_pairs,
           len(list_intersect(nouns || noun_pairs, soft))::INT AS soft_skills,
           len(list_intersect(nouns || noun_pairs, hard))::INT AS hard_skills
    FROM prepared
    JOIN tokenised USING (row_no) LEFT JOIN top_nouns USING (row_no) LEFT JOIN top_pairs USING (row_no), lists
)
SELECT *, (downloaddate - postdate)::INT AS days_posted FROM adverts LEFT JOIN features USING (row_no)
