-- The stored ledger in its typed form: text kept exactly, whole-number values, valid times.
SELECT row_id, coalesce(player, '') AS player, coalesce(squad, '') AS squad,
       coalesce(matched_club, '') AS matched_club, coalesce(url, '') AS url, coalesce(value_raw, '') AS value_raw,
       (CASE WHEN regexp_matches(value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(value, '^([0-9]+)', 1) AS BIGINT) END) AS value, (CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M:%S') END) AS updated_at, coalesce(status, '') AS status
FROM value_ledger
