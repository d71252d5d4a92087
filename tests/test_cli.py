"""The command line finds every job taking (spark, tables_dir)."""

from __future__ import annotations

from tickforge.__main__ import available_jobs


def test_every_job_is_reachable_from_the_command_line():
    names = available_jobs()
    for job in ("hourly_bars", "daily_quality", "refresh_marts", "ingest_tick_stream", "decode_tick_messages"):
        assert job in names
