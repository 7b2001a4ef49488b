"""Test that the corpus operators' joins match standard joins while avoiding partition skew."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, largest_task_share, to_rows
from tests.llm.corpora import with_clashing_columns
from tillframe.llm import corpus
from tillframe.llm.groups import join_salted
from tillframe.llm.sieve import prefilter_by_keys
from tillframe.session import temporary_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "exceeded",
    [(), ("MAX_BROADCAST_BYTES",), ("MAX_BROADCAST_BYTES", "MAX_SIEVE_BITS")],
)
def test_all_join_strategies_return_same_rows(
    documents, odd_rows, monkeypatch, exceeded
):
    for limit_name in exceeded:
        monkeypatch.setattr(corpus, limit_name, 0)
    rows = [*enumerate(map(str, range(50))), *odd_rows]
    matched_rows = set(rows[::2])
    docs = with_clashing_columns(documents(rows))
    keys = corpus.select_keyed_texts(documents(matched_rows)).select(
        "doc_key", F.lit([7]).alias("spans")
    )

    joined_df = corpus.join_on_doc_key(docs, keys).select(
        "doc_id", "text", "spans", "`a.b`"
    )
    assert_same_rows(
        joined_df,
        [(*row, [7] if row in matched_rows else None, "extra") for row in rows],
    )
    for filter_fn, keep_matches in ((corpus.only, True), (corpus.without, False)):
        filtered_df = filter_fn(docs, keys)
        assert filtered_df.dtypes == docs.dtypes
        result_df = filtered_df.select("doc_id", "text")
        assert_same_rows(
            result_df, [row for row in rows if (row in matched_rows) == keep_matches]
        )


def test_prefilter_keeps_all_keys_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 20)
    candidates_df, rejected_df = prefilter_by_keys(df, df["id"], keys, 5000)
    candidate_ids, rejected_ids = (
        {key for (key,) in to_rows(part)} for part in (candidates_df, rejected_df)
    )
    assert (
        candidate_ids >= {*range(0, 100_000, 20)}
        and len(candidate_ids) < 5000 + 0.02 * 95_000
    )
    assert rejected_ids == {*range(100_000)} - candidate_ids
    assert (
        "hashpartitioning"
        not in rejected_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") < 1000, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(0, 2000, 3).select(
        (F.col("id") % 900).alias("key"), F.col("id") * 2
    )
    lookup_df = lookup_df.toDF("key", "value")
    with temporary_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(joined_df, to_rows(skewed_df.join(lookup_df, "key", how)))
        assert largest_task_share(joined_df) < 0.3
