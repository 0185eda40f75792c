-- Chains of primary key changes, followed one move at a time.
WITH RECURSIVE changes AS (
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
), moves AS (
    SELECT * EXCLUDE (old_image, new_image), [source_id, file_no, start_pos, row_idx] AS place,
        lag(if(action = 'move_in', place, NULL)) OVER of_row AS continues
    FROM touches
    WHERE action <> 'update'
    WINDOW of_row AS (PARTITION BY source_id, db_name, table_name, row_id ORDER BY file_no, start_pos, row_idx)
    QUALIFY action = 'move_out'
), chains AS (
    SELECT place, place AS chain, 1::BIGINT AS hop FROM moves WHERE continues IS NULL
    UNION ALL
    SELECT moves.place, chain, hop + 1 FROM moves JOIN chains ON moves.continues = chains.place
)
SELECT source_id, log_file, start_pos, row_idx, db_name, table_name, old_id, new_id,
    arg_min(old_id, hop) OVER (PARTITION BY chain) AS origin_id,
    arg_max(new_id, hop) OVER (PARTITION BY chain) AS final_id,
    hop
FROM moves JOIN chains USING (place)
