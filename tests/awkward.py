"""Generates a small capture of edge cases. All of it is synthetic test data.

It covers every column type and fault, reused table ids, format changes within a file, partial and missing row
images, added and dropped columns, chained key updates, duplicates, and deliberately corrupted text.
"""

import json
import random
import struct
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from rowtide.sources.tables import SCHEMAS
from tests import writer
from tests.model import binlog
from tests.model.cells import micros_to_datetime
from tests.samples import create_arrow_table
from tests.writer import ABSENT, LogFile, Table

ORDERS_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
    "o_orderpriority string"
)
SOURCES = range(1, 7)
FILE_NUMBERS = (999_998, 999_999, 1_000_002)
TEXTS = [
    *("", "paid", "Paid", "new", "sent", "NULL", "é", "é", "\U0001f600", "￿", " "),
    *(
        "10",
        "010",
        "+10",
        "-0",
        " 10",
        "10\n",
        "10.0",
        "1e1",
        ".5",
        "5.",
        "1d",
        "0x1A",
        "１０",
    ),
    *("1e999", "nan", "-INF", "+nan", "9223372036854775808", "-9223372036854775808"),
    *('"\\/<&>', "\b\t\n\f\r\x00\x1f\x7f", "\\u001f", "[]"),
]
INVALID_UTF8_BYTES = [
    b"\xe2\x82",
    b"a\xf0\x9f\x98z",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xff" * 9,
    b"\xf4\x90\x80\x80\xc3\xa9",
]
DOUBLES = [
    *(0.0, -0.0, 1.5, -1e-9, 5e-7, 0.0078125, 0.9999995, 123456789012.34),
    *(2.0**63, -(2.0**63), 1e22, -1.7e308, 5e-324),
]
STATEMENTS = [
    *(
        "begin",
        "CREATE TABLE t (a int)",
        " \n/* DROP */\t/**/alter table t",
        "/* open DROP",
        "/*/ */Truncate t",
    ),
    *(
        "DROPPED",
        "SELECT 'DROP'",
        "\u00a0DROP t",
        "rename_x",
        "",
        b"DROP TABLE \xe2\x82",
    ),
]

VARCHAR = (15, 48, 0)
LONG_VARCHAR = (15, 0, 4)
MONEY = (246, 10, 2)
PURCHASE_COLUMNS = [
    (8,),
    (8,),
    VARCHAR,
    (3,),
    MONEY,
    MONEY,
    (5, 8),
    VARCHAR,
    (18, 3),
    (17, 6),
    (252, 2),
]
NARROW_PURCHASE_COLUMNS = [*PURCHASE_COLUMNS[:3], (2,), *PURCHASE_COLUMNS[4:]]
INCOMPATIBLE_PURCHASE_COLUMNS = [
    *PURCHASE_COLUMNS[:5],
    (246, 12, 2),
    *PURCHASE_COLUMNS[6:],
]
ACCOUNT_COLUMNS = [
    (8,),
    LONG_VARCHAR,
    VARCHAR,
    (1,),
    (246, 12, 2),
    (10,),
    (18, 2),
    (254, 254, 40),
]
LEDGER_COLUMNS = [
    (8,),
    (8,),
    (254, 247, 1),
    (246, 24, 10),
    (246, 9, 0),
    (246, 65, 30),
    (3,),
    (254, 248, 2),
    (17, 3),
]
EDGE_CASE_TYPES = [
    *[
        (3,),
        (9,),
        (13,),
        (4, 4),
        (246, 4, 4),
        (246, 18, 9),
        (14,),
        (12,),
        (7,),
        (11,),
        (6,),
        (253, 60, 0),
    ],
    *[
        (254, 238, 144),
        (254, 247, 2),
        (254, 248, 8),
        (16, 3, 4),
        (16, 0, 8),
        (249, 1),
        (250, 3),
        (251, 4),
    ],
    *[
        (245, 4),
        (255, 4),
        (18, 0),
        (18, 6),
        (17, 0),
        (17, 1),
        *((19, digits) for digits in range(7)),
    ],
]
# The column layouts that each table alternates between.
LAYOUTS = {
    ("shop", "purchases"): [
        PURCHASE_COLUMNS,
        PURCHASE_COLUMNS,
        NARROW_PURCHASE_COLUMNS,
        INCOMPATIBLE_PURCHASE_COLUMNS,
        PURCHASE_COLUMNS[:9],
    ],
    ("shop", "accounts"): [
        ACCOUNT_COLUMNS,
        ACCOUNT_COLUMNS,
        ACCOUNT_COLUMNS[:7],
        ACCOUNT_COLUMNS[:3],
    ],
    ("billing", "ledger"): [
        LEDGER_COLUMNS,
        [*LEDGER_COLUMNS[:6], (2,), LEDGER_COLUMNS[7]],
    ],
    ("Shop", "purchases"): [PURCHASE_COLUMNS],
    ("odd/db", 'me"nü'): [EDGE_CASE_TYPES],
    ("", "wide"): [[(3,), *[VARCHAR, (1,)] * 130]],
}
LEDGER_DECLARED_TYPES = {
    **{
        "id": "bigint",
        "voucher": "bigint unsigned",
        "entry_kind": "enum('charge','write off')",
    },
    **{
        "amount": "decimal(24,10)",
        "units": "decimal(9,0)",
        "rate": "decimal(65,30)",
        "fee_cents": "int unsigned",
    },
    **{
        "marks": "set('a','b c','d','e','f','g','h','i','j')",
        "booked_at": "timestamp(3)",
    },
}
SERVER_VERSIONS = [
    ("5.7.14-log", 0),
    ("5.10.0", 1),
    ("5.6.1", 1),
    ("5.6.0-m4", None),
    ("5.1.3", None),
]


class RandomGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def chance(self, probability):
        return self.random() < probability


def write_capture(output_dir, seed=1):
    """Write all capture tables to ``output_dir``."""
    rng = RandomGenerator(seed)
    logs = [
        _generate_log_file(rng, source_id, file_number)
        for source_id in SOURCES
        for file_number in FILE_NUMBERS
    ]
    events = [row for log in logs for row in _generate_captured_events(rng, log)]
    changes = list(_generate_parsed_changes(rng, events))
    accounts = [
        _generate_snapshot_row(rng, source_id, account_id)
        for source_id in SOURCES[:4]
        for account_id in range(1, 12)
    ]
    tables = {
        "binlog_events": _add_duplicates(rng, events),
        "binlog_files": list(_generate_archived_files(rng, logs)),
        "row_changes": _add_duplicates(rng, changes),
        "forward_configs": [
            (config_id, rng.pick(1, 2, 3, 4, 5, 9), text)
            for config_id, text in enumerate(_generate_configs(rng))
        ],
        "column_catalog": _build_column_catalog(),
        "log_listings": _add_duplicates(rng, list(_generate_log_listings(rng, logs))),
        "replay_requests": [
            _generate_replay_request(rng, request_id) for request_id in range(40)
        ],
        "post_attempts": list(
            _generate_delivery_attempts(rng, sorted({change[:3] for change in changes}))
        ),
        "account_dump": _add_duplicates(rng, accounts),
        "orders": [_order(rng, key) for key in range(200)],
    }
    tables |= _generate_versioned_and_named_configs(RandomGenerator(seed + 1))
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(rows, SCHEMAS.get(name, ORDERS_SCHEMA)),
            f"{output_dir}/{name}.parquet",
        )


def generate_encoded_value(rng, type_code, meta1=0, meta2=0):
    """Return a random value of the given column type in its binlog encoding."""
    date_parts = (
        rng.pick(0, 1, 1500, 1969, 2024, 2025, 9999),
        rng.pick(0, 2, 3, 3, 12),
        rng.pick(0, 9, 9, 29, 31),
    )
    time_parts = (rng.pick(2, 23), rng.randrange(60), rng.randrange(60))
    micros = rng.pick(0, 1, 999_999, 120_000)
    text = rng.choice(INVALID_UTF8_BYTES if rng.chance(0.15) else TEXTS)
    match type_code:
        case 1 | 2 | 3 | 8 | 9 | 13:
            size = binlog.INTEGER_BYTES.get(type_code, 1)
            return writer.encode_integer(
                rng.pick(*range(-1, 11), 256**size // 2, 256**size // 2 - 1), size
            )
        case 246:
            unscaled = rng.pick(
                0,
                5,
                1000,
                10**meta1 - 1,
                rng.randrange(10**meta1),
                rng.randrange(10**4),
            )
            digits = str(unscaled).zfill(meta1)
            sign = rng.pick("", "-") if unscaled else ""
            return writer.encode_decimal(
                f"{sign}{digits[: meta1 - meta2]}.{digits[meta1 - meta2 :]}",
                meta1,
                meta2,
            )
        case 4:
            return struct.pack("<f", rng.pick(0.1, -2921.9482, 3e38, 1e-45, 10.0))
        case 5:
            return struct.pack("<d", rng.pick(*DOUBLES, 10.0, rng.uniform(-9, 9)))
        case 7:
            return writer.encode_integer(rng.pick(0, 10, 2**32 - 1))
        case 10 | 14:
            return writer.date(*date_parts)
        case 11:
            return writer.encode_integer(rng.pick(-8385959, -1, 0, 10, 123456), 3)
        case 12:
            return writer.encode_integer(
                int("".join(f"{part:02}" for part in date_parts + time_parts)), 8
            )
        case 16:
            return rng.getrandbits(8 * meta2 + meta1).to_bytes(
                meta2 + (meta1 > 0), "big"
            )
        case 17:
            return writer.encode_timestamp(
                *rng.pick((0, 0), (10, micros), (1_741_487_400, micros)), meta1
            )
        case 18:
            return writer.encode_datetime(*date_parts, *time_parts, micros, meta1)
        case 19:
            return writer.time(
                rng.pick(1, -1),
                *rng.pick((0, 0, 0), time_parts, (838, 59, 59)),
                micros,
                meta1,
            )
        case 254 if meta1 in (247, 248):
            return rng.pick(
                writer.encode_integer(rng.randrange(4), meta2), rng.randbytes(meta2)
            )
        case 15 | 253 | 254:
            return writer.encode_length_prefixed(
                text, 1 + (meta1 != 254 if type_code == 254 else meta2 > 0)
            )
        case 245 | 249 | 250 | 251 | 252 | 255:
            return writer.encode_length_prefixed(text, meta1)
    return b""


def generate_expression(rng, num_columns, depth):
    """Return a random valid filter expression over the first ``num_columns`` column ordinals."""
    if depth and rng.chance(0.6):
        left, right = (
            generate_expression(rng, num_columns, depth - 1) for _ in range(2)
        )
        return {"left": left, "op": rng.pick("and", "or"), "right": right}
    column, other_column = (f"$${rng.randrange(num_columns)}" for _ in range(2))
    operand = rng.pick(
        other_column, rng.choice(TEXTS), rng.pick(0, 10, -1, 2**70), rng.pick(0.5, 1e1)
    )
    left, right = rng.sample(
        [column, operand] if rng.chance(0.9) else [7, "07", "8", 70], 2
    )
    return {
        "left": left,
        "op": rng.pick("=", "!=", ">", ">=", "<", "<="),
        "right": right,
    }


def _format_log_file_name(file_number):
    return f"db.main-bin.{file_number:06}"


def _generate_log_file(rng, source_id, file_number):
    log = LogFile(
        source_id,
        _format_log_file_name(file_number),
        writer.BASE_EPOCH_SECONDS + FILE_NUMBERS.index(file_number) * 4 * 86400,
    )
    for txn_index in range(20):
        if txn_index == (2 if source_id == 6 else 0) or rng.chance(0.05):
            log.format(
                *rng.choice(SERVER_VERSIONS),
                id_bytes=rng.pick(4, 6),
                created=rng.pick(0, log.second),
            )
        if rng.chance(0.3):
            status_vars = rng.randbytes(rng.pick(0, 300))
            log.statement(
                rng.choice(STATEMENTS),
                rng.pick("", "shöp"),
                status_vars,
                error=rng.pick(0, 1050),
            )
        if rng.chance(0.2):
            log.event(rng.pick(2, 15, 19, 30, 34, 255), bytes(rng.pick(0, 3, 9, 12)))
        _append_transaction(rng, log)
    return log


def _append_transaction(rng, log):
    if rng.chance(0.9):
        log.statement("BEGIN")
    table_keys, count = (
        (list(LAYOUTS)[:2], rng.randrange(5))
        if rng.chance(0.6)
        else (list(LAYOUTS), rng.pick(1, 1, 2))
    )
    for table_key in rng.choices(table_keys, k=count):
        log.second += rng.randrange(-3600, 6 * 3600)
        table = Table(
            *table_key, rng.choice(LAYOUTS[table_key]), rng.pick(7, 8, 9, 2**32 - 1)
        )
        if rng.chance(0.03):
            table = table._replace(columns=[(3,), rng.pick((0, 7, 2), (99,))])
        if rng.chance(0.03):
            table = table._replace(table_id=12345)
        else:
            log.table_map(table, padding=rng.chance(0.5))
        for _ in range(rng.pick(1, 1, 2)):
            _append_row_event(rng, log, table)
    if rng.chance(0.6):
        log.commit()
    elif rng.chance(0.7):
        log.statement(rng.pick("COMMIT", "ROLLBACK"))


def _append_row_event(rng, log, table):
    op = rng.pick(*["insert"] * 2, *["update"] * 4, "delete")
    presence_probability = rng.pick(1, 1, 0.7, 0.2)
    masks = [
        [rng.chance(presence_probability) for _ in table.columns]
        for _ in range(2 if op == "update" else 1)
    ]
    masks[0][0] = True
    images = []
    key_size = binlog.INTEGER_BYTES[table.columns[0][0]]
    for _ in range(rng.pick(0, 1, 1, 1, 1, 2, 3, 12 if len(table.columns) < 12 else 1)):
        row_id = rng.randrange(9)
        for is_after_image, mask in enumerate(masks):
            key = writer.encode_integer(
                rng.randrange(9) if is_after_image and rng.chance(0.4) else row_id,
                key_size,
            )
            values = [
                None if rng.chance(0.1) else generate_encoded_value(rng, *column)
                for column in table.columns[1:]
            ]
            images.append(
                [
                    value if present else ABSENT
                    for value, present in zip([key, *values], mask)
                ]
            )
    corrupt_payload = (
        rng.pick(lambda payload: payload[:-1], lambda payload: payload + b"\0")
        if rng.chance(0.05)
        else bytes
    )
    log.rows(
        table, op, images, rng.pick(1, 2), rng.pick(b"", b"\1\xfe"), corrupt_payload
    )


def _generate_captured_events(rng, log):
    for position, data in log.events.items():
        epoch_seconds = struct.unpack_from("<I", data)[0] + rng.pick(-2, 1, 600, 90_000)
        received_at = micros_to_datetime(epoch_seconds * 10**6 + rng.randrange(2))
        corrupt_variants = [
            None,
            b"",
            data[:18],
            data[:-1],
            data + b"\0",
            data[:17] + b"\xff\xff" + data[19:],
        ]
        if data[4] in (15, 19) or rng.chance(0.93):
            yield log.source_id, log.name, position, received_at, data
        elif rng.chance(0.8):
            yield log.source_id, log.name, position - rng.pick(
                0, 0, 3
            ), received_at, rng.choice(corrupt_variants)


def _generate_archived_files(rng, logs):
    file_ids = iter(rng.sample(range(1000), 200))
    for log in [
        *logs[::2],
        *(_generate_log_file(rng, source_id, FILE_NUMBERS[1]) for source_id in (1, 3)),
    ]:
        content = log.content()
        first_half = content[: len(content) // 2]
        corrupt_variants = [
            None,
            b"",
            b"\xfebin",
            b"not a log",
            first_half,
            first_half,
            content + bytes(40),
            content[:-1],
        ]
        for copy in [content, *rng.sample(corrupt_variants, rng.randrange(3))]:
            yield next(file_ids), log.source_id, log.name, datetime(
                2025, 2, rng.randrange(20, 28)
            ), copy


def _generate_parsed_changes(rng, events):
    for event in binlog.decode(
        binlog.Event(*row[:3], row[4], row[3]) for row in events
    ):
        for change in event.changes if rng.chance(0.95) else []:
            retained_images = [
                image if rng.chance(0.97) else None
                for image in (change.old_image, change.new_image)
            ]
            images = [
                image and [cell._asdict() for cell in image]
                for image in retained_images
            ]
            yield *change.key, change.event_time, event.received_at, *change.names, change.op, *images


def _generate_configs(rng):
    yield from [
        None,
        "",
        "[]",
        '{"dest": 5}',
        '{"filter": {"filters": [{"columns": [-1]}]}}',
        '{"filter": {"fil',
    ]
    yield from [
        "{}",
        '{"mysql": {"user": "", "port": 1, "host": null}, "dest": null, "filter": {"filters": null}}',
    ]
    for index in range(12):
        rules = [_generate_rule(rng) for _ in range(rng.pick(1, 3, 12))]
        yield json.dumps(
            {
                "dest": f"http://receiver{index % 3}.example/in",
                "filter": {"filters": rules},
            }
        )


def _generate_versioned_and_named_configs(rng):
    configs = list(_generate_configs(rng))
    dates = [datetime(2025, 3, day) for day in (1, 6, 6, 9, 12, 30)]
    column_names = [row[3] for row in _build_column_catalog()] + ["ID", "id ", "7", ""]

    def generate_named_rule():
        scope, columns = rng.pick(
            ({"table": "ledger"}, column_names[:9]),
            ({"database": "shop"}, column_names[9:14]),
            ({}, column_names),
        )
        where = {
            "left": f"$${rng.choice(columns)}",
            "op": rng.pick("<", "!=", ">="),
            "right": rng.pick(3, "$$1"),
        }
        return scope | {
            "columns": rng.sample([*columns, 0], rng.randrange(3)),
            "where": rng.pick(where, where, None),
        }

    named_configs = configs[:9] + [
        json.dumps({"filter": {"filters": [generate_named_rule() for _ in range(3)]}})
        for _ in range(15)
    ]
    return {
        "config_versions": [
            (key, rng.randrange(22), rng.choice(dates), rng.choice(configs))
            for key in range(70)
        ],
        "named_configs": [
            (key, rng.choice(SOURCES), text) for key, text in enumerate(named_configs)
        ],
    }


def _generate_rule(rng):
    database, table = rng.pick(
        *LAYOUTS, ("shop", ""), (None, "purchases"), ("SHOP", None)
    )
    num_columns = len(EDGE_CASE_TYPES) if database == "odd/db" else 10
    empty_condition = rng.pick(None, {"left": "$$99", "op": ""})
    return {
        "database": database,
        "table": table,
        "columns": rng.choices(range(num_columns), k=rng.randrange(3)),
        "where": (
            generate_expression(rng, num_columns, rng.randrange(4))
            if rng.chance(0.8)
            else empty_condition
        ),
    }


def _build_column_catalog():
    ledger_rows = [
        ("billing", "ledger", ordinal, *column, True)
        for ordinal, column in enumerate(LEDGER_DECLARED_TYPES.items())
    ]
    return ledger_rows + [
        ("shop", "accounts", ordinal, f'[n"{ordinal}\t]', "text", False)
        for ordinal in (0, 1, 3, 7, 20)
    ]


def _generate_log_listings(rng, logs):
    for log in logs[3:]:
        for day in (8, 10, 12) if log.source_id != 3 else (12,):
            if day == 12 or binlog.file_no(log.name) < 10**6 or log.source_id == 4:
                size = rng.randrange(log.end * (2 if day == 12 else 1))
                yield log.source_id, datetime(2025, 3, day), log.name, str(size)


def _generate_replay_request(rng, request_id):
    start_file, end_file = (
        _format_log_file_name(rng.randrange(999_997, 1_000_004)) for _ in range(2)
    )
    end_position = rng.pick(None, start_file, end_file, end_file), rng.pick(
        None, rng.randrange(20_000)
    )
    return (
        request_id,
        rng.pick(1, 2, 6, 9),
        start_file,
        rng.randrange(10_000),
        *end_position,
    )


def _generate_delivery_attempts(rng, event_keys):
    attempt_ids = iter(rng.sample(range(10**5), 10**4))
    for event_key in [*event_keys, (7, _format_log_file_name(1), 4)]:
        for _ in range(0 if event_key[0] == 2 else rng.pick(0, 1, 1, 2, 5)):
            dest = f"http://{rng.pick('a', 'A')}.example"
            posted_at = datetime(2025, 3, 12, 23, 50) + timedelta(
                seconds=20 * rng.randrange(60)
            )
            yield next(attempt_ids), *event_key, dest, posted_at, rng.pick(
                200, 200, 202, 204, 503, None
            ), None


def _generate_snapshot_row(rng, source_id, account_id):
    log_position = _format_log_file_name(
        rng.pick(*FILE_NUMBERS, 1_000_002)
    ), rng.randrange(20_000)
    text_values = rng.choice(TEXTS), rng.pick(None, "", "NULL")
    date_values = rng.pick(None, "0000-00-00", "1500-02-28"), rng.pick(
        "0000-00-00 00:00:00", "2025-03-09 02:30:00"
    )
    return (
        source_id,
        *log_position,
        str(account_id),
        *text_values,
        "-3",
        "-0.50",
        *date_values,
        rng.pick(None, " ja"),
    )


def _order(rng, order_key):
    price = rng.pick(*DOUBLES, None, float("nan"), float("inf"), float("-inf"))
    order_date = rng.pick(
        None, datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 500_000)
    )
    return (
        order_key,
        rng.pick(None, -1, 99, 100),
        rng.pick("F", "F", "F", "f", None),
        price,
        order_date,
        None,
    )


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 30
