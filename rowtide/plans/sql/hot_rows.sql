-- The ten most often changed rows of each table.
WITH counted AS (
    SELECT db_name, table_name, source_id, coalesce(old_image, new_image)[1].i AS row_id,
        count(DISTINCT (log_file, start_pos, row_idx)) AS change_count, max(event_time) AS last_time
    FROM row_changes
    GROUP BY ALL
)
SELECT db_name, table_name,
    row_number() OVER (PARTITION BY db_name, table_name ORDER BY change_count DESC, source_id, row_id)::INT AS place,
    source_id, row_id, change_count, last_time
FROM counted
QUALIFY place <= 10
