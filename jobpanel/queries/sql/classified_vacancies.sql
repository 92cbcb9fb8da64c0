-- The classified observations that are no job seekers', with their listing's columns and their features.
SELECT *,
       coalesce(educationlevel IN ('Bachelors Degree', 'Masters Degree', 'PhD'), false)::INT AS bachelor_degree,
       coalesce(type = 'Full-time', false)::INT AS fulltime,
       coalesce(experiencelevel IN ('Management', 'Executive/Director', 'Senior Executive (President, CEO)'),
                false)::INT AS exp_management,
       coalesce(experiencelevel = 'Entry level', false)::INT AS exp_entrylevel,
       compensation::DOUBLE AS comp
FROM {{enrich_snapshots}}
WHERE jobsector IS DISTINCT FROM 'Jobs Wanted' AND employtype IS DISTINCT FROM 'Job Seeker'
