-- Whole events that do not start where the one before them ends.
WITH readable AS (
    SELECT DISTINCT source_id, log_file, start_pos, hex(event_bytes[:19]) AS header, octet_length(event_bytes) AS size
    FROM binlog_events
    WHERE octet_length(event_bytes) >= 19
), whole AS (
    SELECT * FROM readable
    WHERE size = ('0x' || header[25:26] || header[23:24] || header[21:22] || header[19:20])::BIGINT
), compared AS (
    SELECT source_id, log_file, start_pos,
        start_pos - lag(start_pos + size, 1, 4) OVER in_file AS missing_bytes,
        greatest(file_no - lag(file_no) OVER in_source - 1, 0) AS missing_files
    FROM (SELECT *, split_part(log_file, '.', -1)::BIGINT AS file_no FROM whole)
    WINDOW in_file AS (PARTITION BY source_id, log_file ORDER BY start_pos),
        in_source AS (PARTITION BY source_id ORDER BY file_no, start_pos)
)
SELECT * FROM compared WHERE missing_bytes <> 0 OR missing_files <> 0
