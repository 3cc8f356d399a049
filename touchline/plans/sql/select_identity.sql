-- The sheet's player and squad columns as text, NULL as ''.
SELECT row_id, coalesce(CAST(player AS VARCHAR), '') AS player, coalesce(CAST(squad AS VARCHAR), '') AS squad
FROM squad_sheet
