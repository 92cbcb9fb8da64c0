SELECT downloaddate, uniqueadid, postdate, jobsector, bachelor_degree, fulltime, exp_management, exp_entrylevel, comp
FROM {{classified_vacancies}}
