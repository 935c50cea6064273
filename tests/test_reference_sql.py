"""Every report with reference SQL equals its DuckDB result, row for row."""

import pytest

from orderlake.plans import batch, reports
from orderlake.plans import sql as reference_sql
from tests.oracle import compare

# Reports whose SQL states a stream's final table; tested in test_streaming.
STREAMED = {"incremental_silver_stream", "streaming_daily_revenue"}

NAMES = [n for n in reference_sql.queries() if n not in STREAMED]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, tables_root, name, scale):
    root = f"{tables_root}/{scale}"
    fn = getattr(reports, name, None) or getattr(batch, name)
    ok, msg = compare(fn(spark, root), root, name)
    assert ok, msg
