"""Test the scalar functions against Python's arithmetic and codecs, with and without ANSI mode."""

import itertools
import math
import random
import struct

import pytest

from rowtide.functions import (
    as_binary,
    as_double,
    as_long,
    as_text,
    as_timestamp,
    floats,
)
from rowtide.functions.binary import utf8
from rowtide.functions.comparisons import OUTCOMES_BY_OPERATOR, compare
from rowtide.functions.names import table_folder
from rowtide.schemas import CELL_TYPE
from tests.awkward import INVALID_UTF8_BYTES, DOUBLES, TEXTS
from tests.compare import assert_same_rows, collect_rows
from tests.model import cells
from tests.model.cells import Cell
from tests.samples import create_df

DECIMALS = [
    "0.00",
    "-0.50",
    "10",
    "10.000",
    "-10.01",
    "9.99",
    "9007199254740993",
    "9" * 35,
    f"{'9' * 35}.{1:030}",
]
CELLS = [
    *(
        Cell(8, i=value)
        for value in (
            0,
            -1,
            10,
            2**53,
            2**63 - 1,
            -(2**63),
            253_402_300_799,
            253_402_300_800,
        )
    ),
    *(Cell(5, d=value) for value in (*DOUBLES, 10.0, -0.5, math.nan, -math.inf)),
    *(Cell(246, s=value) for value in DECIMALS),
    *(
        Cell(18, i=value)
        for value in (
            0,
            -1,
            10_000_000,
            10_000_001,
            1_741_487_400_000_000,
            -62_135_596_800_000_000,
        )
    ),
    *(Cell(19, i=value) for value in (-1_500_000, 10_999_999, 400 * 3_600_000_000)),
    *(
        Cell(15, s=value)
        for value in (
            *TEXTS,
            "Infinity",
            "1e-999",
            "0" * 30 + "7",
            "1970-01-01 00:00:10",
        )
    ),
    *(
        Cell(252, b=value)
        for value in (b"", b"\n", b"10", struct.pack("<d", 1.5), *INVALID_UTF8_BYTES)
    ),
    *(
        Cell(10, i=-86_400_000_000),
        Cell(247, i=10, b=b"\n"),
        Cell(245, b=b"10"),
        Cell(13, i=2012),
    ),
    *(Cell(8, is_null=True), Cell(15, present=False), Cell(245, is_null=True)),
]


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def any_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def generate_doubles():
    rng = random.Random(2)
    random_doubles = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(2000)]
    near_ties = [
        rng.randrange(10 ** rng.randrange(1, 13)) / 1e6 + 5e-7 for _ in range(2000)
    ]
    exact_ties = [odd / 128 for odd in range(1, 400, 2)]
    boundaries = [2.0**power for power in range(-1074, 1024, 7)] + [
        10.0**power for power in range(-9, 60)
    ]
    neighbours = [
        math.nextafter(value, toward)
        for value in near_ties + boundaries
        for toward in (0, math.inf)
    ]
    return [
        value
        for value in random_doubles
        + near_ties
        + exact_ties
        + boundaries
        + neighbours
        + DOUBLES
        if math.isfinite(value)
    ]


def test_double_formatting_and_byte_encoding_match_python(spark, any_mode):
    values = generate_doubles()
    converted_df = create_df(spark, zip(values), "d double").selectExpr(
        "d", floats.format_six_decimals("d"), floats.to_bytes("d")
    )
    assert_same_rows(
        converted_df,
        [(value, f"{value:f}", struct.pack("<d", value)) for value in values],
    )


def test_each_invalid_byte_becomes_one_replacement_character(spark):
    # Synthetic inputs: every four-byte sequence of UTF-8 boundary bytes, plus one long string.
    boundary_bytes = [
        0x00,
        0x24,
        0x80,
        0x8F,
        0x90,
        0xA0,
        0xBF,
        0xC1,
        0xC2,
        0xE0,
        0xE1,
        0xED,
        0xF0,
        0xF4,
        0xF5,
    ]
    values = [
        *map(bytes, itertools.product(boundary_bytes, repeat=4)),
        "aé€".encode() * 100_000 + b"\xe2\x82",
    ]
    converted_df = create_df(spark, zip(values), "b binary").selectExpr("b", utf8("b"))
    assert_same_rows(
        converted_df, [(value, cells.decode_utf8(value)) for value in values]
    )


def test_cell_casts_match_reference_model(spark, any_mode):
    cast_exprs = [
        cast("cell") for cast in (as_text, as_long, as_double, as_binary, as_timestamp)
    ]
    converted_df = create_df(
        spark, enumerate(CELLS), f"n int, cell {CELL_TYPE}"
    ).selectExpr("n", *cast_exprs)
    reference_casts = (
        cells.text,
        cells.long,
        cells.double,
        cells.binary,
        cells.timestamp,
    )
    assert_same_rows(
        converted_df,
        [
            (n, *(cast(cell) for cast in reference_casts))
            for n, cell in enumerate(CELLS)
        ],
    )


def test_cell_comparisons_match_reference_model_for_all_operators(spark, any_mode):
    pairs = list(itertools.product(CELLS, repeat=2))
    comparison_exprs = [
        compare("a", "b", left_is_constant="false", for_equality=flag)
        for flag in ("false", "true")
    ]
    results = collect_rows(
        create_df(spark, pairs, f"a {CELL_TYPE}, b {CELL_TYPE}").selectExpr(
            *comparison_exprs
        )
    )
    for pair, result in zip(pairs, results, strict=True):
        for op, accepted in OUTCOMES_BY_OPERATOR.items():
            expected = cells.holds({"left": "$$0", "op": op, "right": "$$1"}, pair)
            assert (result[op in ("=", "!=")] in accepted) == expected, (pair, op)


def test_table_folder_names_are_path_safe_and_unique(spark):
    names = [
        ("shop", "a"),
        ("Shop", "a"),
        ("a.b", "c"),
        ("a", "b.c"),
        ("", ""),
        ("_x", "../ü=%"),
        ("_x", "../ö=%"),
    ]
    tables_df = create_df(spark, names, "db_name string, table_name string")
    folders = [name for (name,) in collect_rows(tables_df.selectExpr(table_folder()))]
    assert len(set(folders)) == len(names)
    assert all(
        set(name) <= set("abcdefghijklmnopqrstuvwxyz0123456789.-") and name[0] != "."
        for name in folders
    )
