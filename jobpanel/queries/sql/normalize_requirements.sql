SELECT source, uniqueid, postdate, downloaddate, clean_requirements
FROM {{advert_features}}
WHERE source <> 'legacy'
