"""Check that a decoding task's memory usage stays bounded for wide rows with varying NULL patterns."""

import sys
from unittest import mock

import pyarrow as pa

from rowtide.operators import images
from tests import writer

NUM_COLUMNS = 1000


def build_sparse_inserts(null_masks):
    """Build one synthetic insert of text columns per mask, with a NULL for each set bit."""
    presence_bitmap = writer.encode_bitmap([True] * NUM_COLUMNS)
    payloads = []
    for null_mask in null_masks:
        values = writer.encode_length_prefixed("a") * (
            NUM_COLUMNS - null_mask.bit_count()
        )
        payloads.append(
            presence_bitmap
            + writer.encode_integer(null_mask, len(presence_bitmap))
            + values
        )
    metadata = "insert", bytes([15]) * NUM_COLUMNS, bytes([32, 0]) * NUM_COLUMNS
    return pa.array(payloads), *(pa.repeat(field, len(payloads)) for field in metadata)


def test_memory_is_bounded_for_wide_rows_with_distinct_null_masks():
    with mock.patch.object(images.F, "arrow_udf") as arrow_udf:
        images.changes()
    decode_images = arrow_udf.call_args.args[0]
    num_rows = 1200
    baseline_blocks = sys.getallocatedblocks()
    block_deltas = []
    null_counts = []
    for changes in decode_images(
        build_sparse_inserts(range(start, start + 20))
        for start in range(0, num_rows, 20)
    ):
        block_deltas.append(sys.getallocatedblocks() - baseline_blocks)
        null_counts += [
            image.values.field("is_null").true_count
            for image in changes.flatten().field("new_image")
        ]
    assert null_counts == [null_mask.bit_count() for null_mask in range(num_rows)]
    assert max(block_deltas) < 1.5 * max(block_deltas[: len(block_deltas) // 4])
