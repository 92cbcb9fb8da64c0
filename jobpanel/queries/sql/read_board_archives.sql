WITH typed AS (
    SELECT *,
           [try_cast(regexp_extract(replace(x, ',', ''), '^[0-9]+$') AS BIGINT) FOR x IN f] AS numbers,
           [try_cast(regexp_extract(x, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) FOR x IN f[:4]] AS dates
    FROM {{csv_fields}}
    WHERE kind = 'board_archive' AND len(f) = 27
)
SELECT record_id, numbers[1] AS uniqueid, dates[2] AS postdate, f[3] AS posttime, dates[4] AS downloaddate,
       f[5] AS downloadtime, f[6] AS stat, f[7] AS jobtitle, f[8] AS company, f[9] AS location,
       numbers[10] AS num_applicants, numbers[11] AS num_vacancies, numbers[12] AS num_seen,
       numbers[13] AS num_shortlisted, numbers[14] AS num_rejected, f[15] AS experience_needed,
       f[16] AS career_level, f[17] AS job_type, f[18] AS salary, f[19] AS education_level, f[20] AS gender,
       f[21] AS travel_frequency, string_split(f[22], '>') AS languages, f[23] AS vacancies,
       string_split(f[24], '>') AS roles, string_split(f[25], '>') AS keywords,
       string_split(f[26], '>') AS requirements, string_split(f[27], '>') AS industries
FROM typed
WHERE numbers[1] IS NOT NULL AND dates[2] IS NOT NULL AND dates[4] IS NOT NULL
