-- The little-endian header fields of every distinct event.
WITH readable AS (
    SELECT DISTINCT source_id, log_file, start_pos, hex(event_bytes[:19]) AS header, octet_length(event_bytes) AS size
    FROM binlog_events
    WHERE octet_length(event_bytes) >= 19
)
SELECT source_id, log_file, start_pos,
    make_timestamp(('0x' || header[7:8] || header[5:6] || header[3:4] || header[1:2])::BIGINT * 1000000) AS event_time,
    ('0x' || header[9:10])::INT AS event_type,
    ('0x' || header[17:18] || header[15:16] || header[13:14] || header[11:12])::BIGINT AS server_id,
    ('0x' || header[25:26] || header[23:24] || header[21:22] || header[19:20])::BIGINT AS event_size,
    ('0x' || header[33:34] || header[31:32] || header[29:30] || header[27:28])::BIGINT AS end_pos,
    ('0x' || header[37:38] || header[35:36])::INT AS flags,
    event_size = size AS is_whole
FROM readable
