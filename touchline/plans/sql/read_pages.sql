-- Latest fetch per key and tier, copies counted once, failed fetches kept.
SELECT request_key, tier, snapshot_id, url, replace(coalesce(html, ''), chr(65533), '') AS html, error,
       error IS NOT NULL AS failed, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key, tier ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM search_snapshots) d
) t
WHERE rn = 1
