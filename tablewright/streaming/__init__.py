"""Incremental loads and streaming aggregates.

Input tables are read as streams of arriving files.  Jobs that must merge
late revisions into earlier results do so per micro-batch with
``foreachBatch``, committing a new version of their target (see
:mod:`tablewright.operators.versions`) tagged with the batch id; a batch that
is replayed after a restart either finds its tag committed and is skipped, or
merges to the same result again.  Jobs whose result is a plain aggregate over
de-duplicated rows use Spark's own checkpointed streaming state.
"""

from tablewright.streaming.jobs import (
    daily_revenue_stream,
    load_payments,
    upsert_reports,
    weekly_cases_stream,
)

__all__ = ["daily_revenue_stream", "load_payments", "upsert_reports", "weekly_cases_stream"]
