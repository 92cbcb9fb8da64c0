-- The columns of both feature tables, for board observations and for adverts of the older layout.
SELECT source, uniqueid, row_id, postdate, downloaddate, stat, num_applicants, num_vacancies, num_seen,
       num_shortlisted, num_rejected, no_company_identity, fulltime, parttime, contract, gender_female, gender_male,
       language_english, language_arabic, min_bachelors, some_travel, career_manager, career_entry,
       requirements_num, requirement_bachelor, experience_min, experience_max, open_positions, days_posted, address,
       newlocation, cairo, giza, alexandria, other_region, jobrole0, jobrole1, jobrole2, indtype0, indtype1,
       indtype2, clean_requirements, soft_skills, hard_skills
FROM {{advert_features}}
