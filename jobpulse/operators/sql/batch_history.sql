-- Batches per feed by outcome over all time.
SELECT source_name, count(*) AS total_batches_all_time,
       count(*) FILTER (WHERE status = 'success') AS successful_batches_all_time,
       count(*) FILTER (WHERE status = 'failed') AS failed_batches_all_time,
       count(*) FILTER (WHERE status = 'running') AS running_batches_all_time,
       max(finished_at) FILTER (WHERE status = 'failed') AS last_failed_at
FROM load_batches GROUP BY source_name
