-- Ledger rows breaking a rule, with every rule they break (sorted names).
WITH checked AS (
  SELECT l.row_id,
         list_sort(list_filter([
           CASE WHEN s.row_id IS NULL THEN 'orphan' END,
           CASE WHEN NOT (l.status IS NULL OR lower(trim(l.status, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'nan', 'none', 'null')) AND l.status NOT IN ('ok', 'value_not_found', 'not_found')
                     AND NOT (starts_with(l.status, 'error:') AND length(l.status) > 6) THEN 'status' END,
           CASE WHEN NOT (l.updated_at IS NULL OR lower(trim(l.updated_at, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'nan', 'none', 'null')) AND (CASE WHEN regexp_matches(l.updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(l.updated_at, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'updated_at' END,
           CASE WHEN NOT (l.value IS NULL OR lower(trim(l.value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'nan', 'none', 'null')) AND (CASE WHEN regexp_matches(l.value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(l.value, '^([0-9]+)', 1) AS BIGINT) END) IS NULL THEN 'value' END,
           CASE WHEN ((CASE WHEN regexp_matches(l.value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(l.value, '^([0-9]+)', 1) AS BIGINT) END) IS NOT NULL AND ((CASE WHEN l.value_raw IS NULL OR lower(trim(l.value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'null', 'none', 'nan') THEN NULL WHEN regexp_matches(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$') THEN TRY_CAST(round_even(TRY_CAST(replace(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 1), ',', '.') AS DOUBLE) * (CASE lower(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 2)) WHEN 'm' THEN 1000000.0 WHEN 'k' THEN 1000.0 ELSE 1.0 END), 0) AS BIGINT) ELSE TRY_CAST(nullif(regexp_replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[^0-9]', '', 'g'), '') AS BIGINT) END) IS NULL OR (CASE WHEN regexp_matches(l.value, '^[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(l.value, '^([0-9]+)', 1) AS BIGINT) END) <> (CASE WHEN l.value_raw IS NULL OR lower(trim(l.value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'null', 'none', 'nan') THEN NULL WHEN regexp_matches(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$') THEN TRY_CAST(round_even(TRY_CAST(replace(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 1), ',', '.') AS DOUBLE) * (CASE lower(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 2)) WHEN 'm' THEN 1000000.0 WHEN 'k' THEN 1000.0 ELSE 1.0 END), 0) AS BIGINT) ELSE TRY_CAST(nullif(regexp_replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[^0-9]', '', 'g'), '') AS BIGINT) END)))
                  OR ((l.value IS NULL OR lower(trim(l.value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'nan', 'none', 'null')) AND (CASE WHEN l.value_raw IS NULL OR lower(trim(l.value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('', 'null', 'none', 'nan') THEN NULL WHEN regexp_matches(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$') THEN TRY_CAST(round_even(TRY_CAST(replace(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 1), ',', '.') AS DOUBLE) * (CASE lower(regexp_extract(replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ' ', ''), '^([0-9]+(?:[.,][0-9]+)?)[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([mMkK])?$', 2)) WHEN 'm' THEN 1000000.0 WHEN 'k' THEN 1000.0 ELSE 1.0 END), 0) AS BIGINT) ELSE TRY_CAST(nullif(regexp_replace(trim(replace(replace(replace(replace(replace(replace(l.value_raw, '€', ''), '$', ''), '£', ''), 'â‚¬', ''), 'Â£', ''), chr(160), ' '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[^0-9]', '', 'g'), '') AS BIGINT) END) IS NOT NULL) THEN 'value_mismatch' END
         ], lambda x: x IS NOT NULL)) AS problems
  FROM value_ledger l LEFT JOIN (SELECT DISTINCT row_id FROM squad_sheet) s ON l.row_id = s.row_id
)
SELECT row_id, problems FROM checked WHERE len(problems) > 0
