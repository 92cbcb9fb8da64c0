SELECT jobsector, count(*) AS n_obs, avg(i_photo) AS i_photo, avg(i_featured) AS i_featured,
       avg(pageviews) AS pageviews, avg(compensation) AS compensation, avg(userjoinyear) AS userjoinyear,
       avg(emailavail) AS emailavail, avg(phoneavail) AS phoneavail, avg(bachelor_degree) AS bachelor_degree,
       avg(fulltime) AS fulltime, avg(comp) AS comp, avg(exp_management) AS exp_management,
       avg(exp_entrylevel) AS exp_entrylevel
FROM {{classified_vacancies}}
WHERE jobsector IS NOT NULL
GROUP BY jobsector
