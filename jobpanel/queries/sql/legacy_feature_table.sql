SELECT * EXCLUDE (source, uniqueid, downloaddate, stat) FROM {{feature_rows}} WHERE source = 'legacy'
