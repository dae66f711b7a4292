-- Latest successful batch of every search scope.
WITH sb AS (SELECT DISTINCT r.source_name, r.search_scope_key, r.batch_id, b.started_at AS batch_started_at
            FROM api_requests r JOIN load_batches b ON b.batch_id = r.batch_id AND b.status = 'success')
SELECT source_name, search_scope_key, batch_id AS latest_batch_id, batch_started_at AS latest_batch_started_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name, search_scope_key ORDER BY batch_started_at DESC, batch_id DESC) AS rn
  FROM sb) WHERE rn = 1
