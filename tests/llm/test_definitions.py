"""Check that the corpus queries match their SQL definitions on typical, edge-case and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import Sql
from tillhouse.llm import definitions, queries

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return data_dir
    texts = pa.array(EDGE_CASE_TEXTS * 5 if request.param == "odd" else [], pa.string())
    ids = pa.array(range(len(texts)), pa.int64())
    path = tmp_path_factory.mktemp(request.param)
    pq.write_table(pa.table({"doc_id": ids, "text": texts}), path / "documents.parquet")
    pq.write_table(
        pa.table({"page_id": ids, "url": texts, "html": texts}), path / "pages.parquet"
    )
    return str(path)


def test_shared_line_removal(spark, folder):
    Sql(folder).assert_equal(
        queries.shared_line_removal(spark, folder), definitions.SHARED_LINE_REMOVAL_SQL
    )


def test_warc_round_trip(spark, folder):
    Sql(folder).assert_equal(
        queries.warc_round_trip(spark, folder), definitions.WARC_ROUND_TRIP_SQL
    )


def test_exact_duplicates(spark, folder):
    Sql(folder).assert_equal(
        queries.exact_duplicates(spark, folder), definitions.EXACT_DUPLICATES_SQL
    )


def test_quality_metrics(spark, folder):
    metrics_df = queries.quality_verdicts(spark, folder).select(*BASE_METRIC_COLUMNS)
    Sql(folder).assert_equal(metrics_df, definitions.QUALITY_MEASURES_SQL)
