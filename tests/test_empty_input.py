"""Test that every report succeeds on empty input and still returns the expected schema."""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_type

from signalyard.reports import REPORTS
from tests.support.compare import assert_rows_equal

REPORT_COLUMNS_PATH = Path(__file__).parent / "support" / "report_columns.txt"
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in REPORT_COLUMNS_PATH.read_text().splitlines()
)


@pytest.mark.parametrize("name", REPORTS)
def test_report_of_empty_tables(result, name):
    success_rows = [(batch, False, None, 0, 0) for batch in ("all", "clean")]
    assert_rows_equal(result, success_rows if name == "stage_strict" else [])
    actual_columns = (
        f"{field.name} {from_arrow_type(field.type).simpleString()}"
        for field in result.schema
    )
    assert ", ".join(actual_columns) == EXPECTED_COLUMNS[name]
