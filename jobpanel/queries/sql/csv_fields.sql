-- The well-formed CSV records, each with the list f of its fields; empty fields are null.
WITH lines AS (
    SELECT record_id, kind, regexp_replace(record, '\r$', '') || ',' AS line FROM csv_records
)
SELECT record_id, kind,
       [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-3], '""', '"') ELSE x[:-2] END, '')
        FOR x IN regexp_extract_all(line, '("([^"]|"")*"|[^",\r\n]*),')] AS f
FROM lines
WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",\r\n]*),)+')
