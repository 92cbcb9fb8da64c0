SELECT source, uniqueid, postdate, downloaddate, nouns, noun_pairs
FROM {{advert_features}}
WHERE source <> 'legacy'
