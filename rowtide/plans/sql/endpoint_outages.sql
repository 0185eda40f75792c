-- Runs of five or more failed posts to one destination.
WITH numbered AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER in_order AS run, lead(posted_at) OVER in_order AS next_at
    FROM post_attempts
    WINDOW in_order AS (PARTITION BY dest ORDER BY posted_at, attempt_id)
)
SELECT dest, first(attempt_id ORDER BY posted_at, attempt_id) AS first_attempt_id,
    min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS failures,
    count(DISTINCT (source_id, log_file, start_pos)) AS event_count,
    last(next_at ORDER BY posted_at, attempt_id) AS recovered_at
FROM numbered
WHERE http_status IS DISTINCT FROM 200
GROUP BY dest, run
HAVING count(*) >= 5
