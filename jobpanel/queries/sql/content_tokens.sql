SELECT source, uniqueid, postdate, downloaddate, tokens, pairs
FROM {{advert_features}}
WHERE source <> 'legacy'
