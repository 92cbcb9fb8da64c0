SELECT source, uniqueid, postdate, downloaddate, soft_skills, hard_skills
FROM {{advert_features}}
WHERE source <> 'legacy'
