"""Lists, maps and records make an exact round trip through the store."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from quadweave.functions import containers, values
from tests.support.rows import evaluate

# Each key with its type and some values as SQL.
COLLECTIONS = {
    "vector": (
        "array<float>",
        "array(1e-45, '-0.0', 'inf')",
        "array('nan', null, 0.1)",
        "array()",
    ),
    "doubles": ("array<double>", "array(2e23, 4.9e-324, '-0.0', '-inf', 'nan', null)"),
    "texts": (
        "array<string>",
        r"""array('', null, 'a"\\n\n\t\u0000é😀', 'null', '', '[1]')""",
    ),
    "longs": ("array<array<bigint>>", "array(array(9007199254740993), array(), null)"),
    "by_text": ("map<string, string>", "map('b', null, '', 'x', 'a', '')", "map()"),
    "by_number": (
        "map<double, map<date, binary>>",
        "map(0.1, map('0001-01-01', X'00ff'), 2, null)",
    ),
    "records": (
        "array<struct<a: int, b: string>>",
        "array((1, 'x'), null, (null, null), (1, 'x'))",
    ),
    "record": (
        "struct<at: timestamp, local: timestamp_ntz, fee: decimal(38, 20), span: interval second>",
        "('2026-03-08 07:30:00.000001Z', '2026-03-08 02:30:00.999999', 1e-20, interval 1.5 second)",
        "(null, null, null, null)",
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    def table(key, data_type, *given):
        rows = [
            f"SELECT {n} n, cast({sql} AS {data_type}) {key}"
            for n, sql in enumerate(given)
        ]
        return spark.sql(" UNION ALL ".join(rows))

    return {key: table(key, *given) for key, given in COLLECTIONS.items()}


def test_unpacking_gives_every_float_bit_for_bit(spark):
    data = np.random.default_rng(17).bytes(40_000) + struct.pack(
        ">3f", -0.0, 1e-45, float("-inf")
    )
    unpacked = F.transform(
        containers.unpack_floats("x"), lambda number: number.cast("double")
    )
    floats, none, cut = evaluate(spark, [data, b"", b"abc"], "binary", unpacked)
    assert repr(floats) == repr(
        [number for (number,) in struct.iter_unpack(">f", data)]
    )
    assert (none, cut) == ([], None)


def test_other_values_do_not_pass_for_a_collection(spark):
    terms = [
        '"[1, 2]"',
        r'"[1, \"x\"]"',
        '"[1"',
        '"3"^^<xsd:int>',
        "<a>",
        r'"{\"a\": [5]}"',
        None,
    ]
    readings = (
        values.read_as("x", reading) for reading in ("array<int>", "struct<a: int>")
    )
    assert (
        evaluate(spark, terms, "string", *readings)
        == [([1, 2], None)] + [(None, None)] * 6
    )
