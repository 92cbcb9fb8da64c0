SELECT date_trunc('week', downloaddate)::DATE AS week_start, jobsector, count(*) AS n_obs,
       sum(fulltime)::BIGINT AS n_fulltime, sum(bachelor_degree)::BIGINT AS n_degree, avg(compensation) AS mean_pay
FROM {{classified_vacancies}}
WHERE jobsector IS NOT NULL
GROUP BY ALL
