-- Distinct search URLs of the pending rows' keys, form-encoded.
SELECT request_key,
       (SELECT max(regexp_extract(url, '^(https?://[^/]+)', 1)) FROM value_ledger) || '/schnellsuche/ergebnis/schnellsuche?query=' || replace(url_encode(request_key), '%20', '+') AS url,
       count(*) AS rows
FROM (SELECT trim(player, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS request_key FROM value_ledger WHERE lower(player) NOT IN ('', 'nan')) p
GROUP BY request_key
