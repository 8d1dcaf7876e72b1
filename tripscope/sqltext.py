"""Composition of reference SQL texts from named views.

The reference SQL constants beside each operator are written in DuckDB's
dialect over views named after the input tables; they state what a job
returns so tests can compare the Spark result with an independent engine.
"""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """``WITH name AS (sql), ... SELECT * FROM (body)``, views in the given order."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {ctes} SELECT * FROM ({body})"
