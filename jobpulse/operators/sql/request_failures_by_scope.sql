-- Request outcomes per feed, scope and status code.
SELECT source_name, search_scope_key, response_status_code, count(*) AS request_count,
       count(*) FILTER (WHERE error_message IS NOT NULL OR response_status_code IS NULL
                        OR response_status_code NOT BETWEEN 200 AND 299) AS failed_count,
       count(DISTINCT batch_id) AS batches, max(started_at) AS last_started_at
FROM api_requests GROUP BY ALL
