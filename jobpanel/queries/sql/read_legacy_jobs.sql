WITH given AS (
    SELECT row_id, nullif(nullif(COLUMNS(* EXCLUDE (row_id)), 'NA'), '') AS '\0' FROM legacy_jobs
), typed AS (
    SELECT row_id, experience_needed, career_level, job_type, education_level, gender, travel_frequency, vacancies,
           regexp_extract(split_part(postdate, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AS posted,
           regexp_replace(COLUMNS('^job_company_.*'), '(?s)^b(?:''(.*)''|"(.*)")$', '\1\2') AS '\0',
           try_cast(regexp_extract(replace(COLUMNS('^num_.*'), ',', ''), '^[0-9]+$') AS BIGINT) AS '\0',
           regexp_extract_all(COLUMNS('^(languages|job_roles|industries|requirements)$'),
                              '(?s)''([^''\\]|\\.)*''|"([^"\\]|\\.)*"') AS '\0'
    FROM given
)
SELECT row_id, try_strptime(posted, '%m/%d/%Y')::DATE AS postdate, DATE '2017-08-30' AS downloaddate,
       job_company_name AS company, job_company_location AS location, num_applicants, num_vacancies,
       num_reviewed AS num_seen, num_shortlist AS num_shortlisted, num_rejected, experience_needed, career_level,
       job_type, education_level, gender, travel_frequency, [x[2:-2] FOR x IN languages] AS languages, vacancies,
       [x[2:-2] FOR x IN job_roles] AS roles, [x[2:-2] FOR x IN industries] AS industries,
       [x[2:-2] FOR x IN requirements] AS requirements
FROM typed
