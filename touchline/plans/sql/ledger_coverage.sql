-- Sheet rows by ledger bucket: not seeded, orphan, or the ledger status.
SELECT bucket, count(*) AS rows, count(*) FILTER (WHERE (CASE WHEN regexp_matches(value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(value, '^([0-9]+)', 1) AS BIGINT) END) IS NOT NULL) AS with_value
FROM (
  SELECT CASE WHEN l.row_id IS NULL THEN 'not_seeded'
              WHEN s.row_id IS NULL THEN 'orphan'
              WHEN starts_with(l.status, 'error:') THEN 'error'
              WHEN l.status = '' THEN 'blank'
              ELSE l.status END AS bucket,
         l.value AS value
  FROM squad_sheet s FULL JOIN value_ledger l ON s.row_id = l.row_id
) t
GROUP BY bucket
