-- Each source's first event that never got status 200.
WITH logged AS (
    SELECT DISTINCT source_id, log_file, start_pos, split_part(log_file, '.', -1)::BIGINT AS file_no FROM row_changes
), accepted AS (
    SELECT DISTINCT source_id, log_file, start_pos, http_status FROM post_attempts WHERE http_status = 200
)
SELECT source_id, count(*) AS event_count, count(*) FILTER (http_status IS NULL) AS owed_count,
    first(log_file ORDER BY file_no, start_pos) FILTER (http_status IS NULL) AS resume_file,
    first(start_pos ORDER BY file_no, start_pos) FILTER (http_status IS NULL) AS resume_pos
FROM logged LEFT JOIN accepted USING (source_id, log_file, start_pos)
GROUP BY source_id
