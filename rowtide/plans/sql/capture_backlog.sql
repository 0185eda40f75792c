-- Listed file sizes against the end of the last whole event.
WITH readable AS (
    SELECT DISTINCT source_id, log_file, start_pos, hex(event_bytes[:19]) AS header, octet_length(event_bytes) AS size
    FROM binlog_events
    WHERE octet_length(event_bytes) >= 19
), whole AS (
    SELECT * FROM readable
    WHERE size = ('0x' || header[25:26] || header[23:24] || header[21:22] || header[19:20])::BIGINT
), listed AS (
    SELECT source_id, log_file, max(file_size::BIGINT) AS listed_size FROM log_listings GROUP BY ALL
), captured AS (
    SELECT source_id, log_file, max(start_pos + size) AS reached FROM whole GROUP BY ALL
)
SELECT source_id, log_file, listed_size, coalesce(reached, 4) AS captured_to,
    greatest(listed_size - captured_to, 0) AS behind_bytes
FROM listed LEFT JOIN captured USING (source_id, log_file)
