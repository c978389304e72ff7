"""Every report with a SQL equivalent returns the same rows as its reference statement in DuckDB."""

import pytest

from signalyard.statements import load_statements
from tests.support.compare import assert_matches_statement

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(result, data_dir, name):
    assert assert_matches_statement(result, STATEMENTS[name], data_dir) > 0
