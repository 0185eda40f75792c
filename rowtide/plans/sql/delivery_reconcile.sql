-- Logged events against posted ones.
WITH logged AS (
    SELECT source_id, log_file, start_pos, count(DISTINCT row_idx) AS changes FROM row_changes GROUP BY ALL
), posted AS (
    SELECT source_id, log_file, start_pos, count(*) AS posts, count(*) FILTER (http_status = 200) AS accepted,
        min(posted_at) FILTER (http_status = 200) AS delivered_at
    FROM post_attempts
    GROUP BY ALL
)
SELECT source_id, log_file, start_pos,
    coalesce(changes, 0) AS change_count, coalesce(posts, 0) AS attempts, coalesce(accepted, 0) AS successes,
    CASE
        WHEN changes IS NULL THEN 'unknown_event'
        WHEN posts IS NULL THEN 'never_sent'
        WHEN accepted = 0 THEN 'failed'
        WHEN accepted = 1 THEN 'delivered'
        ELSE 'repeated'
    END AS outcome,
    delivered_at
FROM logged FULL JOIN posted USING (source_id, log_file, start_pos)
