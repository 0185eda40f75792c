-- Changes that do not fit the previous write or removal of their row.
WITH changes AS (
    SELECT DISTINCT ON (source_id, log_file, start_pos, row_idx) *,
        split_part(log_file, '.', -1)::BIGINT AS file_no,
        coalesce(old_image, new_image)[1].i AS old_id,
        coalesce(new_image[1].i, old_id) AS new_id
    FROM row_changes
    WHERE old_id IS NOT NULL
), touches AS (
    SELECT *, old_id AS row_id, if(old_id = new_id, op, 'move_out') AS action FROM changes
    UNION ALL
    SELECT *, new_id, 'move_in' FROM changes WHERE old_id <> new_id
), paired AS (
    SELECT *, lag(action IN ('delete', 'move_out')) OVER of_row AS was_removed, lag(new_image) OVER of_row AS written,
        lag(log_file) OVER of_row AS prev_file, lag(start_pos) OVER of_row AS prev_pos
    FROM touches
    WINDOW of_row AS (PARTITION BY source_id, db_name, table_name, row_id ORDER BY file_no, start_pos, row_idx)
)
SELECT source_id, log_file, start_pos, row_idx, db_name, table_name, row_id, CASE
    WHEN action = 'insert' THEN if(was_removed, NULL, 'insert_on_live')
    WHEN was_removed THEN 'change_on_gone'
    WHEN list_bool_or(list_transform(list_zip(written, old_image, true), lambda pair:
        pair[1].present AND pair[2].present
        AND struct_update(pair[1], type_code := 0) IS DISTINCT FROM struct_update(pair[2], type_code := 0)
    )) THEN 'stale_image'
END AS problem, prev_file, prev_pos
FROM paired
WHERE action <> 'move_in' AND prev_pos IS NOT NULL AND problem IS NOT NULL
