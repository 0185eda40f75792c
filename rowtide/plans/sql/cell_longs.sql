-- The lenient integer value of every current cell.
WITH images AS (
    SELECT DISTINCT ON (source_id, log_file, start_pos, row_idx) *, if(op = 'delete', old_image, new_image) AS image
    FROM row_changes
), cells AS (
    SELECT source_id, log_file, start_pos, row_idx, (generate_subscripts(image, 1) - 1)::INT AS col_idx,
        unnest(image, max_depth := 2)
    FROM images
), with_words AS (
    SELECT *, ('0x' || list_aggregate(
        list_reverse(regexp_extract_all(rpad(hex(b), 16, '0'), '..')), 'string_agg', ''
    ))::UBIGINT::HUGEINT AS word
    FROM cells
)
SELECT source_id, log_file, start_pos, row_idx, col_idx, type_code, coalesce(CASE
    WHEN is_null OR NOT present THEN 0
    WHEN type_code IN (1, 2, 3, 8, 9, 13, 16, 247, 248) THEN i
    WHEN type_code IN (4, 5) THEN try_cast(trunc(d) AS BIGINT)
    WHEN type_code = 246 THEN try_cast(split_part(s, '.', 1) AS BIGINT)
    WHEN type_code IN (7, 10, 12, 14, 17, 18) THEN i // 1000000 - (i % 1000000 < 0)::INT
    WHEN type_code IN (11, 19) THEN i // 1000000
    WHEN type_code IN (15, 253, 254) AND regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT)
    WHEN type_code BETWEEN 249 AND 252 THEN (word - (word >> 63 << 64))::BIGINT
END, 0) AS cell_long
FROM with_words
