"""Tests that stateful jobs produce the same result regardless of input order, batching or interruptions."""

from itertools import count
from pathlib import Path

import pytest

from millpond.commands import COMMANDS
from millpond.storage.folders import CommitLog
from tests.support.hostile import generate_adversarial_tables
from tests.support.plain import group_by
from tests.support.results import compute_expected_rows
from tests.support.tables import assert_same_rows, rows_of

TABLES = generate_adversarial_tables(seed=2)
STATIC_TABLES = {name: TABLES[name] for name in ("feed_registry", "gas_watchlist")}

STREAMS = {
    "stream_landing_snapshots": "open_feeds",
    "stream_validation_quarantine": "flood_statements",
    "stream_gas_revisions": "gas_flows",
    "stream_carbon_daily": "carbon_responses",
    "stream_fault_state": "fault_rows",
}
BATCH_JOBS = {
    "green_belt_job": "open_feeds",
    "smart_meters_bronze": "open_feeds",
    "meter_extracts_job": "landed_files",
    "built_up_areas_job": "landed_files",
    "live_faults_job": "landed_files",
    "carbon_intensity_job": "carbon_responses",
    "gas_upsert": "gas_flows",
    "charge_device_history": "charge_registry",
}


def fail_after_first_commit(monkeypatch):
    """Inject a failure after the job's first commit, leaving any other writes uncommitted."""
    original_add = CommitLog.add
    commit_counter = count()

    def commit_then_fail(*args):
        if next(commit_counter) == 0:
            original_add(*args)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(CommitLog, "add", commit_then_fail)


@pytest.fixture
def run_in_pieces(spark, new_landing, lake, monkeypatch):
    """Load a table in two batches that split its runs, fail and retry the second, then rerun to check idempotency."""

    def run_incrementally(job_name, table):
        def run_job():
            return COMMANDS[job_name](spark, new_landing.path, lake.root.path)

        new_landing.land(**STATIC_TABLES, **{table: TABLES[table][1::2]})
        run_job()
        new_landing.land(**{table: TABLES[table][0::2]})
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            fail_after_first_commit(patch)
            run_job()
        run_job()

        files_before = set(Path(lake.root.path).rglob("part-*"))
        result_df = run_job()
        assert (
            set(Path(lake.root.path).rglob("part-*")) == files_before
        ), "a run without new input wrote data"
        return result_df

    return run_incrementally


@pytest.mark.parametrize(("name", "table"), (STREAMS | BATCH_JOBS).items())
def test_late_data_and_restart_do_not_change_result(
    run_in_pieces, new_landing, name, table
):
    assert_same_rows(
        run_in_pieces(name, table), compute_expected_rows(name, new_landing)
    )


@pytest.mark.parametrize("name", ["stream_gas_revisions", "stream_fault_state"])
def test_backlog_result_is_independent_of_micro_batch_boundaries(
    spark, new_landing, monkeypatch, name
):
    monkeypatch.setattr("millpond.sources.landing.MAX_BYTES_PER_TRIGGER", "1")
    table = STREAMS[name]
    for batch in (TABLES[table][0::3], [], TABLES[table][1::3], TABLES[table][2::3]):
        new_landing.land(**{table: batch})
    assert_same_rows(
        COMMANDS[name](spark, new_landing.path),
        compute_expected_rows(name, new_landing),
    )


def test_fault_archive_writes_rows_exactly_once_in_ordered_batches(run_in_pieces):
    rows = rows_of(run_in_pieces("stream_batch_sink", "fault_rows"))
    columns = ("row_id", "fetched_at", "incidentreference", "powercuttype")
    assert_same_rows(
        [row[:4] for row in rows],
        [tuple(map(row.get, columns)) for row in TABLES["fault_rows"]],
    )
    (first_batch, first_time), (second_batch, second_time) = sorted(
        group_by(rows, lambda row: row[4:])
    )
    assert (first_batch, second_batch) == (0, 1)
    assert first_time <= second_time
