-- Each change once per rule whose database and table it has.
SELECT DISTINCT source_id, log_file, start_pos, row_idx, rule_idx, db_name, table_name, op
FROM (
    SELECT *, unnest([
        if(db_name = 'shop', 0, NULL),
        if(table_name = 'accounts', 1, NULL),
        if(db_name = 'Shop' AND table_name = 'purchases', 2, NULL),
        3,
        if(db_name = 'SHOP', 4, NULL)
    ]) AS rule_idx
    FROM row_changes
)
WHERE rule_idx IS NOT NULL
