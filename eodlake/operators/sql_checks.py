"""All DuckDB check statements, keyed by the analytic they state."""

from __future__ import annotations


def statements() -> dict[str, str]:
    from eodlake.operators import (
        adjustments_sql, coverage_sql, faults_sql, feed_sql, indicators_sql, prepare_sql, quality_sql, ranking_sql, regime_sql,
    )
    from eodlake.streaming import feed_stream_sql

    out: dict[str, str] = {}
    for module in (prepare_sql, feed_sql, quality_sql, adjustments_sql, indicators_sql, ranking_sql, regime_sql, coverage_sql, faults_sql,
                   feed_stream_sql):
        out.update(module.STATEMENTS)
    return out
