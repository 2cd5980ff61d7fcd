"""Each fully specified query against independent DuckDB SQL, on the
regular tables and on the small table set with NULLs and repeated keys."""

import os

import duckdb
import pytest

from compare import diff
from marketlake.plans import oracle
from marketlake.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.ORACLE_SQL))
def test_query_matches_oracle(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = getattr(q, name)(spark, root)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    oracle.register_views(con, root)
    cur = con.execute(oracle.ORACLE_SQL[name])
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_cols
    got = [tuple(r) for r in df.collect()]
    problems = diff(got, expected)
    assert not problems, "\n".join(problems)
