"""Every job with a plain-SQL definition gives the same rows as DuckDB running it."""

import pytest

from compare import data_dir, diff_rows, duckdb_rows
from newsgrid.plans import queries
from newsgrid.plans.sql_definitions import SQL_DEFINITIONS

# Jobs whose cut may fall among rows equal in every ranking key; checked separately.
TIED_CUTS = {"top_events"}


def _rank_key(row):
    """(NumMentions, GLOBALEVENTID) of a top_events row: all that the ranking fixes."""
    return (row[6], row[0])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    got = [tuple(r) for r in getattr(queries, name)(spark, root).collect()]
    _, want = duckdb_rows(SQL_DEFINITIONS[name], root)
    if name in TIED_CUTS:
        assert len(got) == len(want)
        assert sorted(map(_rank_key, got)) == sorted(map(_rank_key, want))
        return
    assert diff_rows(got, want) is None, diff_rows(got, want)
