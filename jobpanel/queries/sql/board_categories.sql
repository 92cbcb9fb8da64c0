SELECT source, uniqueid, postdate, downloaddate, jobrole0, jobrole1, jobrole2, indtype0, indtype1, indtype2
FROM {{advert_features}}
WHERE source <> 'legacy'
