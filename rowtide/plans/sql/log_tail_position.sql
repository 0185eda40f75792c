-- The newest file in each source's latest poll.
WITH latest AS (
    SELECT DISTINCT source_id, polled_at, log_file, file_size::BIGINT AS size,
        split_part(log_file, '.', -1)::BIGINT AS file_no
    FROM log_listings
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY source_id)
)
SELECT source_id, polled_at, arg_max(log_file, file_no) AS log_file, arg_max(size, file_no) AS tail_pos,
    count(*) AS file_count, sum(size)::BIGINT AS total_bytes
FROM latest
GROUP BY source_id, polled_at
