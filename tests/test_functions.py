"""Table-driven tests for column expressions."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from signalyard.functions import names, times, values
from signalyard.functions.channel_types import classify_conversion
from tests.support.compare import collect_rows


def parse_micros(text: str) -> int:
    parsed = datetime.fromisoformat(text).replace(tzinfo=UTC)
    return int(parsed.replace(microsecond=0).timestamp()) * 10**6 + parsed.microsecond


@pytest.fixture
def check(spark):
    def assert_cases(function, types: str, cases: list[tuple]) -> None:
        """Check `function` against each case: a tuple of inputs of the given types, then the expected outputs."""
        fields = [f"arg{index} {dtype}" for index, dtype in enumerate(types.split())]
        input_df = spark.createDataFrame(
            [case[: len(fields)] for case in cases], ", ".join(fields)
        )
        result = function(*map(F.col, input_df.columns))
        columns = result.values() if isinstance(result, dict) else [result]
        assert collect_rows(input_df.select(*columns)) == [
            case[len(fields) :] for case in cases
        ]

    return assert_cases


def test_classify_conversion(check):
    cases = [
        (None, "u", 16, None, None, "int", False, False),
        (None, "u", 31, None, None, "int", False, False),
        (None, "u", 32, None, None, "bigint", False, False),
        (None, "i", 32, None, None, "int", False, False),
        (None, "i", 64, None, None, "bigint", False, False),
        (None, "f", 32, None, None, "double", False, False),
        (None, "u", 8, 0.5, 0.5, "int", False, False),
        (1, "f", 32, 2.0, 0.0, "double", True, False),
        (1, "u", 8, 1.0, -40.0, "int", True, False),
        (1, "u", 8, 2.0, None, "int", True, False),
        (1, "u", 8, None, 0.5, "int", False, False),
        (1, "u", 16, -0.25, 0.0, "double", True, False),
        (1, "u", 8, 1.0, 0.5, "double", True, False),
        (7, "u", 8, 0.5, 0.0, "double", True, True),
        (7, "u", 8, None, None, "int", False, False),
        (2, "u", 16, 0.5, 0.0, "int", False, False),
        (1, "S", 80, 0.5, 0.0, "string", False, False),
        (1, "V", 64, 0.5, 0.0, None, False, False),
        (None, "s", 64, None, None, None, False, False),
    ]
    check(classify_conversion, "int string int double double", cases)


def scaled_integer(raw, a, b, origin):
    return values.to_physical_integer(raw, values.integer_scale(a, b), origin)


def test_integer_scaling_is_exact_across_64_bit_range(check):
    cases = [
        (2**53 + 1, None, 5.0, "", 2**53 + 1),
        (2**53 + 1, 3.0, -2.0, "", 3 * 2**53 + 1),
        (2**62 + 1, 2.0, -(2.0**62), "", 2**62 + 2),
        (-1, 1.0, 2.0**63, "", 2**63 - 1),
        (0, 1e300, 4.0, "", 4),
        (None, 2.0, 1.0, "", None),
    ]
    check(scaled_integer, "bigint double double string", cases)


@pytest.mark.parametrize("raw, factor", [(2**62, 2.0), (1, 2.0**63), (1, 1e300)])
def test_integer_overflow_raises_and_reports_origin(check, raw, factor):
    with pytest.raises(SparkRuntimeException, match="beyond 64 bits in Odometer"):
        check(
            scaled_integer,
            "bigint double double string",
            [(raw, factor, None, "Odometer", None)],
        )


def test_double_scaling_and_flooring(check):
    cases = [
        (3.0, 0.5, None, 1.5),
        (3.0, None, 9.0, 3.0),
        (math.nan, 2.0, 0.0, None),
        (math.inf, 2.0, 0.0, math.inf),
    ]
    check(values.to_physical, "double double double", cases)
    cases = [(-1e-320, -200), (199.99, 0), (-200.0, -200)]
    check(lambda number: values.floor_to_multiple(number, 200), "double", cases)


def test_text_decoding_and_numeric_parsing(check):
    # The malformed bytes are synthetic test data.
    texts = [
        (b"a\0\0", "a"),
        (b"\0a \0", "\0a "),
        (b"\xc3\xa4", "ä"),
        (b"a\xff", None),
        (b"\0", ""),
        (None, None),
    ]
    check(values.decode_text, "binary", texts)
    numbers = {"12.5": 12.5, " +4. ": 4.0, "-.5": -0.5, "1E-3": 0.001}
    numbers |= dict.fromkeys(["SNA", "1d", "nan", "Infinity", "3,5", "", "."])
    numbers |= dict.fromkeys(["1e", "1e999", "1\n", "\t1", "٣", "0x1p3"])
    check(
        values.split_mixed,
        "string",
        [(text, text, number) for text, number in numbers.items()],
    )


def test_file_path_parsing(check):
    cases = [
        ("/x_y/V1_Data1_007_2024-01-02_03-04-05.mf4", "V1", "Data1", "007"),
        ("V1_Data1.mf4", "V1", "Data1", None),
        ("__.mf4", "", "", ""),
        ("/x/mf4", "", None, None),
    ]
    check(names.parse_file_name, "string", cases)
    check(
        names.output_name,
        "string",
        [("/d e/a b:c.mf4", "a_b_c.parquet"), ("abc", ".parquet")],
    )
    check(
        names.folder_name,
        "string",
        [("/a/b/c.mf4", "/a/b"), ("/c.mf4", ""), ("c.mf4", "")],
    )
    check(
        names.vehicle_from_path,
        "string",
        [("/a/V1.old_run.mf4", "V1"), ("V2_a.b", "V2")],
    )
    check(
        lambda path: names.vehicle_from_path(path, 2),
        "string",
        [("/fleet/V7_trial/a.mf4", "V7")],
    )


def test_file_name_timestamp(check):
    cases = {"2024-10-06_02-15-00": parse_micros("2024-10-06 02:15:00")}
    cases |= {"2024-02-29_23-59-59_x": parse_micros("2024-02-29 23:59:59")}
    cases |= dict.fromkeys(
        [
            "2023-02-29_00-00-00",
            "2024-01-01_24-00-00",
            "2024-01-01_23-59-60",
            "2024-1-1_01-01-01",
        ]
    )
    cases |= dict.fromkeys(
        ["2024-01-01 01-01-01", "2024-01-01_01-01-01 (1)", "2024-01-01_01-01-01\n", ""]
    )
    check(
        names.file_name_timestamp,
        "string",
        [(f"V_D_F_{suffix}.mf4", micros) for suffix, micros in cases.items()],
    )


def test_header_tags(check):
    cases = [
        ("x Car: [T 1] y]", "T 1"),
        ("none", None),
        ("Car: [open", None),
        ("Car: [] Car: [b]", None),
        (None, None),
    ]
    check(names.header_tag, "string", cases)
    check(
        lambda comment: names.header_tag(comment, "No. 1"),
        "string",
        [("Nox 1: [a] No. 1: [ b\n]", " b\n")],
    )


def test_timestamps_are_floored_and_offsets_round_to_nearest_microsecond(check):
    cases = [(2.5e-6, 3), (-2.5e-6, -3), (0.4999e-6, 0), (1.5, 1_500_000), (-0.0, 0)]
    check(times.offset_micros, "double", cases)
    check(
        lambda us: times.start_timestamp(F.timestamp_micros(us)),
        "bigint",
        [(123_999, 123_000), (-1, -1000)],
    )
    texts = ["1969-12-31 23:59:59.999999", "2024-10-06 02:15:00.000000"]
    check(times.utc_text, "bigint", [(parse_micros(text), text) for text in texts])
