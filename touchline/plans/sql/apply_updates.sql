-- Ledger cells overwritten by each row's newest result (all six editable columns).
WITH l AS (SELECT row_id, coalesce(player, '') AS player, coalesce(squad, '') AS squad,
       coalesce(matched_club, '') AS matched_club, coalesce(url, '') AS url, coalesce(value_raw, '') AS value_raw,
       (CASE WHEN regexp_matches(value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(value, '^([0-9]+)', 1) AS BIGINT) END) AS value, (CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M:%S') END) AS updated_at, coalesce(status, '') AS status
FROM value_ledger),
n AS (SELECT row_id, matched_club, url, value_raw, (CASE WHEN value_raw IS NULL OR lower(trim(value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'null', 'none', 'nan') THEN NULL WHEN regexp_matches(replace(trim(replace(replace(replace(replace(replace(replace(value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$') THEN TRY_CAST(round_even(TRY_CAST(replace(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 1), ',', '.') AS DOUBLE) * (CASE lower(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 2)) WHEN 'm' THEN 1000000.0 WHEN 'k' THEN 1000.0 ELSE 1.0 END), 0) AS BIGINT) ELSE TRY_CAST(nullif(regexp_replace(trim(replace(replace(replace(replace(replace(replace(value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[^0-9]', '', 'g'), '') AS BIGINT) END) AS value, (CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(updated_at, '%Y-%m-%d %H:%M:%S') END) AS updated_at, status, source
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, result_id DESC) AS rn FROM lookup_results)
WHERE rn = 1)
SELECT l.row_id, l.player, l.squad,
       CASE WHEN n.row_id IS NULL THEN l.matched_club ELSE n.matched_club END AS matched_club,
       CASE WHEN n.row_id IS NULL THEN l.url ELSE n.url END AS url,
       CASE WHEN n.row_id IS NULL THEN l.value_raw ELSE n.value_raw END AS value_raw,
       CASE WHEN n.row_id IS NULL THEN l.value ELSE n.value END AS value,
       CASE WHEN n.row_id IS NULL THEN l.updated_at ELSE n.updated_at END AS updated_at,
       CASE WHEN n.row_id IS NULL THEN l.status ELSE n.status END AS status
FROM l LEFT JOIN n ON l.row_id = n.row_id
