-- Streamed results by status and source, copies counted once.
SELECT status, source, count(DISTINCT result_id) AS results, count(DISTINCT row_id) AS rows
FROM lookup_results
GROUP BY status, source
