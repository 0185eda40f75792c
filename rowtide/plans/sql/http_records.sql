-- Each dumped account as a JSON object with sorted keys.
SELECT DISTINCT source_id, account_id,
    to_json(struct_pack(
        account_id, balance, birth_date, email, locale, log_file, log_pos, nickname, source_id, tier, updated_at
    ))::VARCHAR AS body
FROM account_dump
