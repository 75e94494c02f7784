"""Plan shape: pruned scans, pushed filters, bounded broadcasts, top-k without a
global sort, and no row-at-a-time Python in the hot paths."""

import contextlib
import io

import pytest

from compare import data_dir
from newsgrid.plans import queries
from newsgrid.plans.sql_definitions import SQL_DEFINITIONS

ROOT = "sf0.001"


def _formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


_plan = _formatted


def test_cleaning_reads_only_the_line(spark):
    text = _formatted(queries.clean_mentions(spark, data_dir(ROOT)))
    assert "ReadSchema: struct<line:string>" in text
    assert "PushedFilters: [IsNotNull(line), Not(EqualTo(line,))]" in text


def test_top_k_has_no_global_sort(spark):
    for name in ("top_themes", "top_sources", "top_events"):
        text = _plan(getattr(queries, name)(spark, data_dir(ROOT)))
        assert "TakeOrderedAndProject" in text, name


def test_rankings_are_bounded_lookups(spark):
    text = _plan(queries.mention_theme_fact(spark, data_dir(ROOT)))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text and "INSET" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["mention_theme_fact", "theme_daily_tone", "top_events", "clean_events",
                                  "event_first_report", "theme_cooccurrence", "feed_quality"])
def test_no_python_in_plan(spark, name):
    text = _plan(getattr(queries, name)(spark, data_dir(ROOT)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


PURE_JOBS = sorted(set(SQL_DEFINITIONS) - {
    "end_to_end_run", "pipeline_end_to_end", "resume_ingest", "serving_upsert_theme_day",
    "sink_parquet_append", "sink_parquet_overwrite", "sink_csv"} - {n for n in SQL_DEFINITIONS if n.startswith("stream_")})


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_pairwise_join_or_python(spark, name):
    text = _plan(getattr(queries, name)(spark, data_dir(ROOT)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
        assert bad not in text, (name, bad)
