"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each ``<query>.sql`` file beside the operator modules computes one query's result over
the input tables registered as views under their own names, with the default run
context's dates. The Spark jobs never run this SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every bundled reference query."""
    out = {}
    for f in resources.files("strata.operators").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
