"""Tests that streaming results are independent of batch boundaries, restarts and retries."""

import logging
import random
import time
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward
from tests.awkward import timestamp_at, make_transaction
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    to_rows,
    measure_rows_read,
    run_sql,
)
from tillframe.operators.sales.activity import select_purchases_with_region
from tillframe.plans import sales_sql, streams, streams_sql
from tillframe.session import SHUFFLE_PARTITIONS, temporary_settings
from tillframe.sources.schemas import TABLES
from tillframe.sources.streams import file_stream
from tillframe.sources.tables import load_table, write_table
from tillframe.streaming import fields, ingest, messages, users, windows

SALES = "shop_transactions"
MESSAGES = "txn_messages"


class StreamHarness:
    """Write input files for a streaming job and rebuild it on each run to simulate a restart."""

    def __init__(self, spark, folder, job_factory, table=SALES):
        self.spark = spark
        self.folder = folder
        self.make_job = job_factory
        self.table = table
        self.file_numbers = count()
        (folder / "landing").mkdir()

    def land(self, rows):
        filename = f"{next(self.file_numbers)}.parquet"
        awkward.write_rows(self.folder / filename, self.table, rows)
        (self.folder / filename).rename(self.folder / "landing" / filename)
        return self

    def job(self, **options):
        stream_df = file_stream(
            self.spark, str(self.folder / "landing"), TABLES[self.table]
        )
        return self.make_job(stream_df, str(self.folder / "output"), **options)

    def run(self, **options):
        return self.job(**options).catch_up()

    def crash_after_storing(self, **options):
        """Inject a failure after the batch is written to the sinks but before it is checkpointed."""
        job = self.job(**options)
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("crash staged by the test")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="crash staged by the test"):
            job.catch_up()

    def run_in_thirds(self, rows, **options):
        """Process the rows in three chunks: a successful run, a crashed run and a recovery run."""
        chunk_size = len(rows) // 3
        self.land(rows[:chunk_size]).run(**options)
        self.land(rows[chunk_size : 2 * chunk_size]).crash_after_storing(**options)
        return self.land(rows[2 * chunk_size :]).run(**options)


ARRIVAL_ORDER_CASES = [
    (users.UserCounters, streams_sql.USER_COUNTERS),
    (users.RegionHops, streams_sql.REGION_HOPS),
]


@pytest.mark.parametrize(
    ("job", "sql"),
    ARRIVAL_ORDER_CASES,
    ids=[c[0].__name__ for c in ARRIVAL_ORDER_CASES],
)
def test_ordered_input_matches_sql_after_restart_and_crash(
    spark, tmp_path, awkward_dir, job, sql
):
    sorted_rows = sorted(awkward.sales(), key=lambda row: (row[-1], row[0]))
    finished_job = StreamHarness(spark, tmp_path, job).run_in_thirds(sorted_rows)
    assert_same_table(finished_job.result(), run_sql(sql, awkward_dir))


def test_batch_progress_groups_by_arrival_window_across_micro_batches(
    spark, tmp_path, awkward_dir
):
    finished_job = StreamHarness(spark, tmp_path, windows.BatchProgress).run_in_thirds(
        awkward.sales()
    )
    expected_progress = run_sql(streams_sql.BATCH_PROGRESS, awkward_dir)
    assert_same_table(
        finished_job.table.read(), run_sql(streams_sql.BATCH_TOTALS, awkward_dir)
    )
    assert_same_table(finished_job.result(), expected_progress)
    assert finished_job.report() == {"batches": expected_progress.num_rows}


def test_restart_without_new_input_leaves_archive_unchanged(
    spark, tmp_path, awkward_dir
):
    harness = StreamHarness(spark, tmp_path, ingest.SalesArchive)
    files = harness.run_in_thirds(awkward.sales()).result().inputFiles()
    archive_df = harness.run().result()
    assert sorted(archive_df.inputFiles()) == sorted(files)
    assert_same_table(archive_df, run_sql(streams_sql.ARCHIVED_SALES, awkward_dir))


def test_deduplicates_messages_and_quarantines_rejects_with_payload(
    spark, tmp_path, awkward_dir
):
    job = StreamHarness(spark, tmp_path, messages.MessageSales, MESSAGES).run_in_thirds(
        awkward.make_messages()
    )
    assert_same_table(job.result(), run_sql(streams_sql.MESSAGE_SALES, awkward_dir))
    expected_rejects = run_sql(
        f"""SELECT DISTINCT broker_shard, broker_offset, arrived_at, status, payload
            FROM ({streams_sql.PARSED_MESSAGES}) NATURAL JOIN txn_messages WHERE status <> 'ok'""",
        awkward_dir,
    )
    assert_same_table(job.quarantine.read(), expected_rejects)
    assert job.report()["rejected"] == expected_rejects.num_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (messages.MessageReport, streams_sql.MESSAGE_REPORT),
        (messages.MessageAlerts, streams_sql.MESSAGE_ALERTS),
    ],
    ids=["report", "alerts"],
)
def test_message_jobs_tolerate_crash_and_redelivery(
    spark, tmp_path, awkward_dir, job, sql
):
    rows = awkward.make_messages()
    finished_job = StreamHarness(spark, tmp_path, job, MESSAGES).run_in_thirds(
        rows + rows[:100]
    )
    assert_same_table(finished_job.result(), run_sql(sql, awkward_dir))


def test_redelivered_rows_do_not_add_region_hops(spark, tmp_path):
    rows = [
        make_transaction(1, 0, region="North"),
        make_transaction(2, 5, region="South"),
        make_transaction(3, 9, region="South"),
    ]
    harness = StreamHarness(spark, tmp_path, users.RegionHops)
    harness.land(rows).run()
    job = harness.land([*rows[:2], make_transaction(4, 12, region="West")]).run()
    assert_same_rows(job.result().select("txn_id", "previous_txn_id"), [(2, 1), (4, 3)])
    assert job.report() == {"alerts": 2, "out_of_order": 2}


def test_joins_only_user_state_at_or_after_batch_start(spark, tmp_path, monkeypatch):
    joined_users, original_attach = [], users.attach

    def spy_attach(df, lookup_df, *args):
        joined_users.append(to_rows(lookup_df.select("user_id")))
        return original_attach(df, lookup_df, *args)

    monkeypatch.setattr(users, "attach", spy_attach)
    harness = StreamHarness(spark, tmp_path, users.RegionHops)
    harness.land(
        [make_transaction(1, 0, "a", region="North"), make_transaction(2, 1, "b")]
    ).run()
    job = harness.land(
        [make_transaction(2, 1, "b"), make_transaction(3, 2, "a", region="South")]
    ).run()
    assert joined_users == [[], [("b",)]]
    assert job.report() == {"alerts": 1, "out_of_order": 1}


@pytest.mark.parametrize(("redelivered", "most_scans"), [(0, 4), (10, 5)])
def test_region_hops_scan_count_is_bounded(spark, tmp_path, redelivered, most_scans):
    def make_batch(name, txn_ids):
        rows = [make_transaction(n, n, "ab"[n % 2], region=str(n % 3)) for n in txn_ids]
        file = awkward.write_rows(tmp_path / name, SALES, rows)
        return select_purchases_with_region(spark.read.parquet(file))

    job = StreamHarness(spark, tmp_path, users.RegionHops).job()
    job.store(make_batch("first", range(100)), 0)
    second_batch_df = make_batch("second", range(100 - redelivered, 5100))
    assert (
        5000
        <= measure_rows_read(spark, lambda: job.store(second_batch_df, 1))
        < (most_scans + 0.5) * 5000
    )
    assert job.report() == {"alerts": 5098, "out_of_order": redelivered}


def test_batches_without_new_purchases_preserve_last_purchase_state(spark, tmp_path):
    initial_rows = [
        make_transaction(1, 0, region="North"),
        make_transaction(2, 5, region="South"),
        make_transaction(3, 6, "", region=""),
    ]
    invalid_rows = [
        make_transaction(4, 7, None),
        make_transaction(5, 8, region=None),
        make_transaction(6, None, arrived=9),
    ]
    final_rows = [
        make_transaction(7, 10, region="West"),
        make_transaction(8, 11, "", region=" "),
    ]
    harness = StreamHarness(spark, tmp_path, users.RegionHops)
    for rows in (
        initial_rows * 2,
        [],
        invalid_rows,
        initial_rows[:1] * 2,
        final_rows * 2,
    ):
        job = harness.land(rows).run()
    assert_same_rows(
        job.result().select("txn_id", "previous_txn_id"), [(2, 1), (7, 2), (8, 3)]
    )
    assert_same_rows(job.out_of_order.read().select("txn_id"), [(1,), (1,)])
    assert_same_rows(
        job.last_purchases.read().select("user_id", "txn_id"), [("u", 7), ("", 8)]
    )


def test_arrival_time_ties_are_broken_by_txn_id_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, users.RegionHops)
    harness.land([make_transaction(5, 0, region="North")]).run()
    job = harness.land(
        [make_transaction(txn_id, 0, region="South") for txn_id in (None, 4, 6)]
    ).run()
    assert_same_rows(job.result().select("txn_id", "previous_txn_id"), [(6, 5)])
    assert_same_rows(job.out_of_order.read().select("txn_id"), [(None,), (4,)])


def test_user_counters_handle_extreme_amounts(spark, tmp_path):
    amounts_by_user = {
        "early": [1, 1, 1e26, 1],
        "late": [0.01, 0.02, 0.03, 0.04, 1e307],
    }
    rows = [
        make_transaction(n, n, u, float(a))
        for u, amounts in amounts_by_user.items()
        for n, a in enumerate(amounts)
    ]
    harness = StreamHarness(spark, tmp_path, users.UserCounters)
    harness.land([row for row in rows if row[0] < 2]).run()
    result_df = harness.land([row for row in rows if row[0] >= 2]).run().result()
    assert_same_rows(
        result_df.select("user_id", "total_amount", "alert_total"),
        [("early", 1e26, 1e26), ("late", 1e307, 0.1)],
    )


@pytest.mark.parametrize(
    ("module", "job"),
    [(windows, "ClosedWindows"), (users, "UserCounters")],
)
def test_caches_only_aggregated_data(spark, tmp_path, monkeypatch, module, job):
    row_counts, original_cached = [], module.cached

    def spy_cached(df):
        row_counts.append(df.persist().count())
        return original_cached(df)

    monkeypatch.setattr(module, "cached", spy_cached)
    rows = [make_transaction(n, n % 60, amount=300.0 + n) for n in range(5000)]
    StreamHarness(spark, tmp_path, getattr(module, job)).land(rows).run()
    assert 0 < max(row_counts) <= 20


def test_plan_scores_reuse_saved_model_after_restart(spark, tmp_path, awkward_dir):
    plots_df = load_table(spark, awkward_dir, "plots")
    newest_first = sorted(awkward.planned_plots(), key=lambda row: -row[1])
    harness = StreamHarness(spark, tmp_path, fields.PlanScores, "planned_plots")
    harness.land(newest_first[:50]).run(plots=plots_df)
    resumed_job = harness.land(newest_first[50:]).run(
        plots=plots_df.withColumn("tch", -F.col("tch"))
    )
    assert_same_table(
        resumed_job.result(), run_sql(streams_sql.PLAN_SCORES, awkward_dir)
    )


def test_orthophoto_cover_is_independent_of_upload_order(spark, tmp_path, awkward_dir):
    uploads = [upload[:4] for upload in awkward.make_uploads()]
    harness = StreamHarness(spark, tmp_path, fields.OrthophotoCover, "orthophoto_files")
    job = harness.run_in_thirds([uploads[n] for n in (1, 3, 6, 2, 7, 9, 0, 4, 5, 8)])
    assert_same_rows(
        job.result(), to_rows(streams.stream_orthophoto_cover(spark, awkward_dir))
    )
    assert job.report() == {"paths": 5, "unreadable": 5}


def test_late_sale_merges_two_stored_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, users.UserSessions)
    assert (
        harness.land([make_transaction(1, 0), make_transaction(2, 600)])
        .run()
        .result()
        .count()
        == 2
    )
    assert to_rows(harness.land([make_transaction(3, 300)]).run().result()) == [
        ("u", timestamp_at(0), timestamp_at(900), 3, 3.0)
    ]


def test_closed_windows_are_published_once_and_late_sales_counted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, windows.ClosedWindows)

    def run_batch(*event_times):
        job = harness.land(
            [
                make_transaction(n, event_time)
                for n, event_time in enumerate(event_times)
            ]
        ).run()
        return (
            dict(to_rows(job.result().select("window_start", "txn_count"))),
            job.report(),
        )

    published, report = run_batch(1, 9, 10, 27)
    assert published == {timestamp_at(0): 2, timestamp_at(10): 1}
    assert report == {"published_sales": 3, "dropped_as_late": 0}
    published, report = run_batch(3, 3, 4, 21, 35)
    assert published == {timestamp_at(0): 2, timestamp_at(10): 1, timestamp_at(20): 2}
    assert report == {"published_sales": 5, "dropped_as_late": 3}


def test_closed_windows_limit_partitions_despite_high_shuffle_setting(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_cached = windows.cached

    def spy_cached(df):
        partition_counts.append(df.persist().select("*").rdd.getNumPartitions())
        return original_cached(df)

    monkeypatch.setattr(windows, "cached", spy_cached)
    harness = StreamHarness(spark, tmp_path, windows.ClosedWindows).land(
        [make_transaction(n, n) for n in range(100)]
    )
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "40"}):
        job = harness.run()
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "40"
    assert job.report() == {"published_sales": 90, "dropped_as_late": 0}
    assert len(list(tmp_path.glob("output/checkpoint/state/0/[0-9]*"))) == 12
    assert max(partition_counts) == 1


@pytest.mark.parametrize("job", [windows.TumblingSales, windows.FraudBursts])
def test_watermark_delay_expires_old_windows(spark, tmp_path, job):
    harness = StreamHarness(spark, tmp_path, job)
    harness.land(
        [make_transaction(n, event_time) for n, event_time in enumerate([0, 900] * 4)]
    ).run(delay_seconds=60)
    result_df = (
        harness.land([make_transaction(8, 0), make_transaction(9, 900)])
        .run(delay_seconds=60)
        .result()
    )
    assert set(to_rows(result_df.select("window_start", "txn_count"))) == {
        (timestamp_at(0), 4),
        (timestamp_at(900), 5),
    }


def test_replayed_windows_drop_only_late_sales(spark, awkward_dir):
    start = sales_sql.window_start("ts", 10)
    bounds = run_sql(
        f"""SELECT {start} AS start, region, count(*) AS everything,
                   count(*) FILTER ({start} + INTERVAL 15 SECOND > latest) AS on_time
            FROM (SELECT *, max(ts) OVER (ORDER BY arrived_at) AS latest FROM shop_transactions)
            WHERE start + INTERVAL 15 SECOND <= (SELECT max(ts) FROM shop_transactions)
            GROUP BY ALL""",
        awkward_dir,
    )
    rows = to_rows(streams.stream_late_data(spark, awkward_dir))
    published = {(start, region): txn_count for start, _, region, txn_count, _ in rows}
    assert len(published) == len(rows)
    for start, region, total_count, on_time_count in to_rows(bounds):
        assert on_time_count <= published.pop((start, region), 0) <= total_count
    assert not published


@pytest.mark.parametrize("others", [0, 3000])
def test_replay_drops_same_late_sales_regardless_of_input_size(
    spark, tmp_path, caplog, others
):
    period = streams.LATE_DATA_SPAN
    on_time_rows = [
        make_transaction(1, 1),
        make_transaction(2, 2),
        make_transaction(3, 60),
        make_transaction(4, period),
        make_transaction(5, 2 * period),
    ]
    late_rows = [
        make_transaction(6, 3, arrived=period),
        make_transaction(7, 4, arrived=period),
        make_transaction(8, 61, arrived=2 * period),
    ]
    filler_rows = [make_transaction(10 + n, 30, region="South") for n in range(others)]
    folder = awkward.write_tables(
        tmp_path, shop_transactions=on_time_rows + late_rows + filler_rows
    )
    with caplog.at_level(logging.INFO, "tillframe"):
        published_df = streams.stream_late_data(spark, folder).filter(
            "region = 'North'"
        )
    assert_same_rows(
        published_df.select("window_start", "txn_count"),
        [(timestamp_at(0), 2), (timestamp_at(60), 1), (timestamp_at(period), 1)],
    )
    assert "'dropped_as_late': 3}" in caplog.text


def test_timed_run_stops_and_restores_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    start_time = time.monotonic()
    assert (
        StreamHarness(spark, tmp_path, windows.BatchTotals)
        .job()
        .run_for(1)
        .result()
        .isEmpty()
    )
    assert time.monotonic() - start_time >= 1
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_csv_and_json_streams_match_parquet(spark, table, tmp_path, awkward_dir, fmt):
    write_table(table(SALES, awkward.sales()).repartition(2), str(tmp_path / "in"), fmt)
    stream_df = file_stream(
        spark, str(tmp_path / "in"), TABLES[SALES], fmt, files_per_batch=1
    )
    archive = ingest.SalesArchive(stream_df, str(tmp_path / "out")).catch_up()
    assert_same_table(
        archive.result(), run_sql(streams_sql.ARCHIVED_SALES, awkward_dir)
    )
