"""Fault injection helpers that fail a job at a chosen commit."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank import files


def inject_commit_failure(monkeypatch, commit_number, published):
    """Fail the nth upcoming commit: just after publishing if ``published`` is true, otherwise just before."""
    original_publish, calls = files.publish_text, []

    def failing_publish(*args):
        calls.append(args)
        if len(calls) != commit_number or published:
            original_publish(*args)
        if len(calls) == commit_number:
            raise InterruptedError

    monkeypatch.setattr(files, "publish_text", failing_publish)


def run_until_commit_failure(
    job, store, source_dir, monkeypatch, batch_number, published
):
    """Start a streaming job and fail it at the commit of micro-batch ``batch_number`` (1-based)."""
    # Add 1 because a stream's first commit declares its tables.
    inject_commit_failure(monkeypatch, batch_number + 1, published)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(store, source_dir).awaitTermination()


def run_with_failure_and_restart(job, store, source_dir, monkeypatch, published):
    run_until_commit_failure(job, store, source_dir, monkeypatch, 2, published)
    job(store, source_dir).awaitTermination()
