-- Newest streamed result per row, copies counted once.
WITH d AS (SELECT DISTINCT * FROM lookup_results),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, result_id DESC) AS rn FROM d),
att AS (SELECT row_id, count(DISTINCT result_id) AS attempts FROM d GROUP BY row_id)
SELECT r.row_id, r.result_id, r.status, r.source, r.url, r.matched_club, r.value_raw,
       (CASE WHEN r.value_raw IS NULL OR lower(trim(r.value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'null', 'none', 'nan') THEN NULL WHEN regexp_matches(replace(trim(replace(replace(replace(replace(replace(replace(r.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$') THEN TRY_CAST(round_even(TRY_CAST(replace(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(r.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 1), ',', '.') AS DOUBLE) * (CASE lower(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(r.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 2)) WHEN 'm' THEN 1000000.0 WHEN 'k' THEN 1000.0 ELSE 1.0 END), 0) AS BIGINT) ELSE TRY_CAST(nullif(regexp_replace(trim(replace(replace(replace(replace(replace(replace(r.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[^0-9]', '', 'g'), '') AS BIGINT) END) AS value, a.attempts,
       (epoch_us(r.received_at) - epoch_us(r.emitted_at)) > 3600000000 AS late
FROM ranked r JOIN att a ON r.row_id = a.row_id
WHERE r.rn = 1
