SELECT * EXCLUDE (row_id) FROM {{feature_rows}} WHERE source <> 'legacy'
