-- The ledger's CSV export read back as text, one record per row in row order.
SELECT row_number() OVER (ORDER BY row_id) AS line,
       CAST(row_id AS VARCHAR) AS row_id, player, squad, matched_club, url, value_raw,
       coalesce(CAST((CASE WHEN regexp_matches(value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(value, '^([0-9]+)', 1) AS BIGINT) END) AS VARCHAR), '') AS value,
       coalesce(strftime((CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M:%S') END), '%Y-%m-%d %H:%M:%S'), '') AS updated_at,
       status
FROM value_ledger
