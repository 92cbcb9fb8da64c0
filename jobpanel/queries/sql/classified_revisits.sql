SELECT uniqueadid, postdate, (DATE '2018-01-01' - postdate)::INT AS age_days,
       'https://classifieds.example/en/ad/' || urllinkshort AS url
FROM classified_index
ANTI JOIN (FROM classified_snapshots WHERE adstatus = 'CLOSED' OR postdate <= DATE '2017-09-30') USING (uniqueadid)
WHERE age_days BETWEEN 0 AND 98 AND age_days % 7 = 0
