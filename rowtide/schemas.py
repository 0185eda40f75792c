"""Key columns and schemas shared across the library.

A *source* is one MySQL server. An event's *address* is its source, log file and the offset of its first
byte. A *change* is one inserted, updated or deleted row; it has an old image, a new image or both. An
*image* is an array with one *cell* per column, and a cell is absent (not logged), NULL or a value.
"""

FILE = ("source_id", "log_file")
EVENT_KEY = (*FILE, "start_pos")
CHANGE_KEY = (*EVENT_KEY, "row_idx")
TABLE_KEY = ("db_name", "table_name")
ROW_KEY = ("source_id", *TABLE_KEY, "row_id")

# Integers and times (in microseconds) are stored in i, floats in d, text and decimals in s, bytes in b.
CELL_TYPE = "struct<type_code:int, present:boolean, is_null:boolean, i:bigint, d:double, s:string, b:binary>"
IMAGE_TYPE = f"array<{CELL_TYPE}>"

EVENT_KEY_SCHEMA = "source_id bigint, log_file string, start_pos bigint"
EVENTS_SCHEMA = f"{EVENT_KEY_SCHEMA}, received_at timestamp_ntz, event_bytes binary"
CHANGES_SCHEMA = (
    f"{EVENT_KEY_SCHEMA}, row_idx int, event_time timestamp_ntz, received_at timestamp_ntz, "
    f"db_name string, table_name string, op string, old_image {IMAGE_TYPE}, new_image {IMAGE_TYPE}"
)
