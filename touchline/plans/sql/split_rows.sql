-- Table-row records of each good latest primary page, numbered from 0.
WITH latest AS (
  SELECT request_key, tier, html, error
  FROM (
    SELECT *, row_number() OVER (PARTITION BY request_key, tier ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM search_snapshots) d
  ) t
  WHERE rn = 1
),
parts AS (
  SELECT request_key, regexp_extract_all(coalesce(html, ''), '(?is)<tr[^>]*>(.*?)</tr>', 1) AS recs
  FROM latest
  WHERE tier = 'primary' AND error IS NULL
)
SELECT request_key, CAST(i - 1 AS INTEGER) AS pos, recs[i] AS row_html
FROM (SELECT request_key, recs, generate_subscripts(recs, 1) AS i FROM parts) u
