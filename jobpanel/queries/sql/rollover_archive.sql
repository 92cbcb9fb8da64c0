WITH joined AS (
    SELECT * REPLACE (
        array_to_string(languages, '>') AS languages, array_to_string(roles, '>') AS roles,
        array_to_string(keywords, '>') AS keywords, array_to_string(requirements, '>') AS requirements,
        array_to_string(industries, '>') AS industries)
    FROM board_archive
)
SELECT uniqueid, postdate, nullif(posttime, '') AS posttime, downloaddate,
       nullif(COLUMNS('^(downloadtime|stat|jobtitle|company|location)$'), '') AS '\0',
       COLUMNS('^num_.*'),
       nullif(COLUMNS('^(experience_needed|career_level|job_type|salary|education_level|gender)$'), '') AS '\0',
       nullif(COLUMNS('^(travel_frequency|languages|vacancies|roles|keywords|requirements|industries)$'), '') AS '\0'
FROM joined
