SELECT source, uniqueid, postdate, downloaddate, no_company_identity, fulltime, parttime, contract, gender_female,
       gender_male, language_english, language_arabic, min_bachelors, some_travel, career_manager, career_entry,
       requirements_num, requirement_bachelor
FROM {{advert_features}}
WHERE source <> 'legacy'
