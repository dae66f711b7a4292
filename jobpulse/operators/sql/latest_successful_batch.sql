-- Each feed's latest successful batch by finish time.
SELECT source_name, batch_id, started_at, finished_at, records_loaded, requests_made FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY finished_at DESC NULLS LAST, started_at DESC, batch_id DESC) AS rn
  FROM load_batches WHERE status = 'success') WHERE rn = 1
