"""Tests for readers, exports and micro-batch sink tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.awkward import make_transaction
from tests.comparing import assert_same_rows, to_rows, measure_rows_read
from tillframe.sources.exports import export_results
from tillframe.sources.schemas import MESSAGES, TRANSACTIONS, SchemaError
from tillframe.sources.sinks import (
    AppendTable,
    DeduplicatedTable,
    UpsertTable,
    build_key_filter,
)
from tillframe.sources.streams import TableReplay, file_stream, normalize_kafka_records
from tillframe.sources.tables import (
    FORMATS,
    read_table,
    create_small_table,
    write_table,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_table(spark, rows, "key string, value int")


@pytest.fixture
def keyed(spark, tmp_path, pairs):
    """Return a factory that reopens the same upsert table on each call, simulating a restart."""
    location = str(tmp_path / "table")
    return lambda: UpsertTable(spark, location, pairs().schema, ["key"], merge_every=2)


@pytest.mark.parametrize("fmt", FORMATS)
def test_round_trip_preserves_edge_case_values(spark, table, tmp_path, fmt):
    texts = [
        *awkward.EDGE_CASE_STRINGS,
        "\r",
        "a\rb",
        '"',
        '""',
        "#comment",
        "\t",
        "\0",
        "\\N",
        "﻿",
    ]
    rows = [
        make_transaction(n, 3000.000001, text, n / 7, text, text)
        for n, text in enumerate(texts)
    ]
    rows += [
        make_transaction(99, None, amount=amount, arrived=0)
        for amount in awkward.NON_FINITE_VALUES
    ]
    location = str(tmp_path / "table")
    assert write_table(table("shop_transactions", rows), location, fmt) == len(rows)
    assert_same_rows(read_table(spark, location, TRANSACTIONS, fmt), rows)


@pytest.mark.parametrize("read", [read_table, file_stream])
def test_schema_error_lists_all_mismatches(spark, table, tmp_path, read):
    invalid_df = (
        table("shop_transactions", [make_transaction(1, 0)])
        .drop("region")
        .withColumn("amount", F.lit("1"))
    )
    write_table(invalid_df, str(tmp_path / "table"))
    with pytest.raises(
        SchemaError, match="amount is string, not double; region is missing"
    ):
        read(spark, str(tmp_path / "table"), TRANSACTIONS)


def test_rejects_csv_with_mismatched_header(spark, pairs, tmp_path):
    (tmp_path / "swapped.csv").write_text("value,key\n1,a\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), pairs().schema, "csv").collect()


def test_rerun_overwrites_only_matching_run_id(pairs, tmp_path):
    other_run = export_results({"result": pairs(("other", 0))}, str(tmp_path))
    export_results({"result": pairs(("a", 1), ("b", 2))}, str(tmp_path), "nightly")
    rerun = export_results({"result": pairs(("c", 3))}, str(tmp_path), "nightly")

    assert re.fullmatch(r"\d{8}_\d{6}", Path(other_run.folder).name)
    assert rerun.row_counts == {"result": 1}
    part_files = tmp_path.glob("nightly/result/*.csv")
    assert [file.read_text() for file in part_files] == ["key,value\nc,3\n"]
    assert to_rows(other_run.read("result")) == [("other", 0)]


@pytest.mark.parametrize("run_id", ["..", "a/../..", "/", "_hidden"])
def test_export_rejects_unsafe_run_id(pairs, tmp_path, run_id):
    with pytest.raises(ValueError, match="plain folder name"):
        export_results({"result": pairs()}, str(tmp_path), run_id)


def test_export_does_not_overwrite_unmanaged_directory(pairs, tmp_path):
    write_table(pairs(("theirs", 1)), str(tmp_path / "nightly" / "result"))
    with pytest.raises(FileExistsError):
        export_results({"result": pairs()}, str(tmp_path), "nightly")
    assert list(tmp_path.glob("nightly/result/*.parquet"))


def test_failed_export_raises(pairs, tmp_path):
    failing_df = pairs(("a", 0)).withColumn("value", 1 / F.col("value"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_results({"good": pairs(), "bad": failing_df}, str(tmp_path))


def test_failed_rerun_preserves_previous_export(pairs, tmp_path):
    results = {"good": pairs(("a", 1)), "bad": pairs(("b", 2))}
    previous_run = export_results(results, str(tmp_path), "run")
    failing_df = pairs(("c", 0)).withColumn("value", 1 / F.col("value"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_results(
            {"good": pairs(("d", 4)), "bad": failing_df}, str(tmp_path), "run"
        )
    assert [to_rows(df) for df in previous_run.read_all().values()] == [
        [("a", 1)],
        [("b", 2)],
    ]


def test_append_is_idempotent_on_retry(spark, pairs, tmp_path):
    sink = AppendTable(spark, str(tmp_path / "log"), pairs().schema)
    assert sink.read().isEmpty()
    for batch_id in (0, 1, 1):
        sink.append(pairs(("a", batch_id)), batch_id)
    assert_same_rows(sink.read(), [("a", 0), ("a", 1)])


def test_deduplicates_regardless_of_arrival_time(spark, table, tmp_path):
    first = make_transaction(1, 0)
    next_day = make_transaction(2, 0, arrived=90000)
    third = make_transaction(3, 0)
    archive = DeduplicatedTable(
        spark, str(tmp_path / "archive"), TRANSACTIONS, ["txn_id"]
    )

    def add_batch(batch_id, *rows):
        return sorted(to_rows(archive.add(table("shop_transactions", rows), batch_id)))

    assert add_batch(0, first, first) == [first]
    assert add_batch(1) == []
    assert add_batch(2, next_day, first, third) == [next_day, third]
    assert add_batch(2, next_day, first, third) == [next_day, third]
    assert add_batch(3, next_day) == []
    assert_same_rows(archive.read(), [first, next_day, third])


def test_upsert_table_matches_dict_across_retries_deletes_and_compaction(keyed, pairs):
    table, expected = keyed(), {}
    for batch_id in range(9):
        updates = {None: batch_id, f"key {batch_id % 5}": batch_id}
        deleted_keys = [None, f"key {batch_id * 3 % 5}"]
        for _ in range(2 if batch_id % 4 == 0 else 1):
            table.upsert(
                pairs(*updates.items()),
                batch_id,
                pairs(*((key, 0) for key in deleted_keys)),
            )
        assert_same_rows(table.read(before=batch_id), expected.items())
        matched_df = table.lookup(pairs(("key 0", 0)).select("key"), before=batch_id)
        assert_same_rows(
            matched_df, [row for row in expected.items() if row[0] == "key 0"]
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
    assert_same_rows(keyed().read(), expected.items())
    folders_read = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders_read == {"000000000-000000007", "000000008-000000008"}


def test_upsert_table_cleans_up_only_files_from_current_run(keyed, pairs, tmp_path):
    keyed().upsert(pairs(("a", 0)), 0)
    reopened_table = keyed()
    for batch_id in range(1, 5):
        reopened_table.upsert(pairs(("a", batch_id)), batch_id)
    assert (tmp_path / "table" / "000000000-000000000").exists()
    assert not (tmp_path / "table" / "000000001-000000001").exists()


def test_failed_upsert_preserves_existing_rows(spark, keyed, pairs):
    keyed().upsert(pairs(("a", 1)), 0)
    failing_df = spark.range(8).selectExpr("'a' AS key", "int(9 / id) AS value")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        keyed().upsert(failing_df, 1)
    assert to_rows(keyed().read()) == [("a", 1)]
    assert keyed().next_batch_id() == 1


def test_upsert_table_rejects_batch_id_reset(keyed, pairs):
    for batch_id in range(2):
        keyed().upsert(pairs(), batch_id)
    with pytest.raises(ValueError, match="new output location"):
        keyed().upsert(pairs(), 0)


def test_replay_emits_one_batch_per_clock_aligned_period(table, tmp_path):
    # The test data starts 20 minutes before the hour.
    expected_batches = [
        [
            make_transaction(1, 0),
            make_transaction(1, 0),
            make_transaction(2, 9000, arrived=1199),
        ]
    ]
    expected_batches += [[make_transaction(3, 1200)], [make_transaction(4, 90_000)]]
    replay = TableReplay(
        table("shop_transactions", sum(expected_batches, [])[::-1]), 3600
    )
    batches = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(to_rows(batch_df))
    )
    for period in replay.periods:
        replay.land(period)
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path)
        ).awaitTermination()
    assert [sorted(batch) for batch in batches] == expected_batches


def test_selective_lookup_skips_most_rows_of_sorted_table(spark, keyed, pairs):
    state_df = spark.range(4_000_000).selectExpr(
        "concat('user_', id) AS key", "int(id) AS value"
    )
    keyed().upsert(state_df.orderBy("key"), 0)
    keyed().upsert(pairs(("user_7", -1)), 1)
    expected = [
        ("user_7", -1),
        *((f"user_{n}", n) for n in range(1, 4_000_000, 350_000)),
    ]
    keys_df = pairs(*expected).select("key")
    matched_df = keyed().lookup(keys_df, 2, build_key_filter(keys_df, "key"))
    assert 0 < measure_rows_read(spark, matched_df.collect) < 400_000
    assert_same_rows(matched_df, expected)


def test_normalizes_kafka_records_to_message_schema(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('{"a": "ñ"}') AS value, 'sales' AS topic,
                  2 AS partition, 7L AS offset, TIMESTAMP '2025-03-30 01:40:00Z' AS timestamp"""
    )
    messages_df = normalize_kafka_records(kafka_df)
    assert messages_df.schema.simpleString() == MESSAGES.simpleString()
    assert to_rows(messages_df) == [(7, 2, awkward.START_TIME, "k", '{"a": "ñ"}')]
