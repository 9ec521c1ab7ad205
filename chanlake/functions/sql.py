"""Composing reference SQL for DuckDB from named sub-queries."""

from __future__ import annotations


def with_views(final: str, *views: tuple[str, str]) -> str:
    """``WITH name AS (sql), ... final`` for the given (name, sql) pairs, in order."""
    if not views:
        return final
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views) + "\n" + final
