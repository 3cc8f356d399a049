-- One blank ledger row per sheet row.
SELECT row_id, coalesce(player, '') AS player, coalesce(squad, '') AS squad, '' AS matched_club, '' AS url,
       '' AS value_raw, CAST(NULL AS BIGINT) AS value, CAST(NULL AS TIMESTAMP) AS updated_at, '' AS status
FROM squad_sheet
