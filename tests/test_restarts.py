"""Tests that streaming job results do not depend on micro-batch boundaries or on restarts after failures."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from eventlens.catalog import JOBS
from eventlens.folders import HadoopPath
from eventlens.operators.changelog import replay_changelog
from eventlens.operators.rows import union_by_name
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    AVAILABLE_NOW_AND_FINALIZE,
    MicroBatch,
)
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import (
    QUERIES,
    LandingZone,
    assert_matches_sql,
    run_ahead,
    run_sql,
    get_reference_sql,
)

# Maps each query name to the job that computes it and any overrides of the job's default options.
CASES = {
    "hot_items": ("hot-items", {}),
    "hot_items_changelog": ("hot-item-changes", {}),
    "hot_pages": ("hot-pages", {}),
    "hot_pages_live_rankings": ("hot-page-board", {}),
    "hot_pages_late_requests": ("late-requests", {}),
    "page_count_revisions": ("page-count-revisions", {}),
    "hourly_pv": ("page-views", {}),
    "hourly_pv_report": ("page-view-reports", {"salts": 3}),
    "hourly_uv": ("visitors", {}),
    "hourly_uv_bitmap": ("bitmap-visitors", {}),
    "running_uv": ("running-visitors", {}),
    "user_sessions": ("user-sessions", {}),
    "marketing_by_channel": ("channel-counts", {}),
    "ad_clicks_by_province": ("province-counts", {}),
    "ad_click_blacklist": ("ad-blacklist", {}),
    "sensor_window_stats": ("sensor-stats", {}),
    "sensor_sliding_median": ("sensor-medians", {}),
    "fleet_sliding_median": ("sensor-medians", {"keys": ()}),
    "arrival_sliding_stats": ("sensor-recent-stats", {}),
    "arrival_sessions": ("sensor-connections", {}),
    "sensor_count_windows": ("sensor-count-windows", {}),
    "sensor_sliding_count_windows": ("sensor-count-windows", {"slide": 5}),
    "sensor_jump_alerts": ("sensor-jumps", {}),
    "sensor_silence_alerts": ("sensor-silence", {}),
    "ingest_user_behavior": ("load-clicks", {}),
    "ingest_access_log": ("load-requests", {}),
    "ingest_sensor_topic": ("load-sensor-topic", {}),
    "behavior_feed_union": ("union-click-feeds", {}),
    "behavior_history_merge": ("merge-history", {}),
    "behavior_dedup_stream": ("drop-resent-clicks", {}),
    "user_latest_state_upsert": ("user-state", {}),
    "arrival_tumbling_counts": ("feed-throughput", {}),
    "running_word_count": ("running-word-count", {}),
    "rolling_max_age": ("rolling-age", {}),
    "rolling_pairwise_average": ("rolling-grade", {}),
    "login_fail_alerts": ("failed-logins", {}),
    "order_pay_timeouts": ("order-timeouts", {}),
    "payment_receipt_reconciliation": ("reconcile-payments", {}),
}


class SimulatedOutage(Exception):
    pass


class FailingFolder(HadoopPath):
    """A directory that raises between writing and publishing files for any path matching ``should_fail``."""

    def __init__(self, spark, path: str, should_fail: Callable[[str], bool]):
        super().__init__(spark, path)
        self.fails = should_fail

    def __truediv__(self, name: str) -> HadoopPath:
        return FailingFolder(self.spark, f"{self.path}/{name}", self.fails)

    def publish(self, write: Callable[[str], None]) -> bool:
        def write_and_fail(staging_path: str) -> None:
            write(staging_path)
            if self.fails(self.path):
                raise SimulatedOutage(self.path)

        return super().publish(write_and_fail)


def fail_on_commit() -> Callable[[str], bool]:
    return lambda path: "/progress/" in path


def fail_on_second_write() -> Callable[[str], bool]:
    failure_flags = iter([False, True])
    return lambda _: next(failure_flags)


def read_job_result(name: str, tables):
    if name == "rolling_max_age":
        return union_by_name(*[table.read() for table in tables.values()])
    return (
        replay_changelog(tables.read())
        if name == "hot_items_changelog"
        else tables.read()
    )


def run_in_three_batches(spark, base_dir, name: str) -> None:
    job_name, options = CASES[name]
    job = JOBS[job_name]
    feeds = generate_edge_case_feeds(seed=2)
    landing = LandingZone(spark, base_dir / "landing")

    def run_job(output: HadoopPath, trigger=AVAILABLE_NOW):
        inputs = {
            key: (landing.stream if spec.streamed else landing.table)(spec.feed)
            for key, spec in job.inputs.items()
        }
        return job.function(**inputs, output=output, trigger=trigger, **options)

    for batch_index, should_fail in enumerate(
        [None, fail_on_commit(), fail_on_second_write()]
    ):
        for source in job.inputs.values():
            rows = feeds[source.feed]
            if source.streamed:
                landing.add(
                    source.feed,
                    rows[
                        len(rows)
                        * batch_index
                        // 3 : len(rows)
                        * (batch_index + 1)
                        // 3
                    ],
                )
            elif batch_index == 0:
                landing.add(source.feed, rows)
        if should_fail:
            with pytest.raises(SimulatedOutage):
                run_job(FailingFolder(spark, f"{base_dir}/output", should_fail))
        tables = run_job(
            HadoopPath(spark, f"{base_dir}/output"),
            AVAILABLE_NOW_AND_FINALIZE if batch_index == 2 else AVAILABLE_NOW,
        )

    columns = run_sql(get_reference_sql(name), landing.folder).column_names
    assert (
        assert_matches_sql(
            read_job_result(name, tables).select(*columns),
            get_reference_sql(name),
            landing.folder,
        )
        > 0
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    with run_ahead(
        request, lambda name: run_in_three_batches(spark, root / name, name)
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_result_is_independent_of_batching_and_restarts(outcomes, case):
    outcomes[case].result()


@pytest.mark.parametrize("name", ["ingest_sensor_topic", "order_pay_timeouts"])
def test_stateful_batch_can_be_recomputed_after_cache_loss(
    spark, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(MicroBatch, "cache", lambda batch, df: df)
    assert_matches_sql(
        QUERIES[name](spark, str(odd_tables)), get_reference_sql(name), odd_tables
    )
