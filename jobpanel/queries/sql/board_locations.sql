SELECT source, uniqueid, postdate, downloaddate, address, newlocation, cairo, giza, alexandria, other_region
FROM {{advert_features}}
WHERE source <> 'legacy'
