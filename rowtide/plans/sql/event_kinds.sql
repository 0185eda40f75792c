-- Distinct events and their bytes per source and event type.
WITH typed AS (
    SELECT DISTINCT source_id, log_file, start_pos,
        coalesce(octet_length(event_bytes), 0) AS size,
        CASE WHEN size >= 19 THEN ('0x' || hex(event_bytes[5:5]))::INT ELSE -1 END AS event_type
    FROM binlog_events
)
SELECT source_id, event_type,
    CASE
        WHEN event_type = -1 THEN 'unreadable'
        WHEN event_type = 2 THEN 'statement'
        WHEN event_type = 15 THEN 'format'
        WHEN event_type = 19 THEN 'table_map'
        WHEN event_type IN (23, 30) THEN 'insert'
        WHEN event_type IN (24, 31) THEN 'update'
        WHEN event_type IN (25, 32) THEN 'delete'
        ELSE 'other'
    END AS kind,
    CASE WHEN event_type BETWEEN 23 AND 25 THEN 1 WHEN event_type BETWEEN 30 AND 32 THEN 2 END AS row_version,
    count(*) AS event_count,
    sum(size)::BIGINT AS byte_count
FROM typed
GROUP BY source_id, event_type
