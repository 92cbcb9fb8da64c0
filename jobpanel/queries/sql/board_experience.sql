SELECT source, uniqueid, postdate, downloaddate, experience_min, experience_max, open_positions, days_posted
FROM {{advert_features}}
WHERE source <> 'legacy'
