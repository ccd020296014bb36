"""Random rows written as CSV and read back through the line reader come back exactly."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerotally import schemas
from aerotally.sources import feeds
from tests.helpers import bag

# text that may hold quotes, commas, line feeds, spaces and non-Latin letters;
# a carriage return is left out because line ends drop it by design
TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n空é;\'x')), min_size=1, max_size=12)
ROW = st.tuples(st.integers(-2**63, 2**63 - 1), *[st.one_of(st.none(), TEXT)] * 5)


def _field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, int):
        return str(value)
    return '"' + value.replace('"', '""') + '"'


def _lines(rows, name, received):
    header = ",".join(schemas.column_names(schemas.COUNTRY_COLUMNS))
    text = "\n".join([header] + [",".join(_field(v) for v in row) for row in rows])
    return [(name, "countries", received, i + 1, line) for i, line in enumerate(text.split("\n"))]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40), block_lines=st.integers(1, 6))
def test_csv_round_trip(spark, rows, block_lines):
    received = datetime.datetime(2026, 4, 1, 20, 0, tzinfo=datetime.timezone.utc)
    lines = _lines(rows, "roundtrip.csv", received)
    df = spark.createDataFrame(lines, "file_name string, feed string, received_at timestamp, "
                                      "line_no int, line string")
    got = feeds.FeedLoad(df, block_lines).table("countries").collect()
    assert bag(got) == bag(rows)
