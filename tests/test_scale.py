"""Tests for skew-handling operators and the query plans generated for large inputs."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from lurewatch.jobs import scan
from lurewatch.operators.alerts import throttle_alerts
from lurewatch.operators.bloom import split_by_membership
from lurewatch.operators.components import connected_components
from lurewatch.operators.intent import SEARCH_SETTING
from lurewatch.operators.joins import lookup, prefilter
from lurewatch.operators.ordering import with_running_aggregates
from lurewatch.operators.scoring import filter_high_risk_mails
from lurewatch.plans import insights, quality, raw, scores, signals, tuning
from lurewatch.sources.catalog import load
from lurewatch.sources.tables import Table
from lurewatch.streaming.incremental import time_range_filter, read_affected_rows
from tests import awkward
from tests.support import (
    at,
    by_key,
    create_df,
    get_query_plan,
    collect_rows,
    get_shuffled_columns,
)


@pytest.mark.parametrize(
    "query",
    [
        scores.risk_score,
        scores.factor_breakdown,
        signals.heuristic_graph,
        signals.mail_links,
        tuning.keyword_precision,
        tuning.weekly_verdict_metrics,
        insights.link_hosts,
        insights.sender_risk_profile,
        insights.signal_frequency,
    ],
)
def test_text_is_read_once_and_never_shuffled(
    spark, sample_dir, as_if_large, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert not re.search("body_text|search_text|response#", get_shuffled_columns(plan))
    assert plan.count("/mails.parquet") == 1
    assert "attachments" not in plan
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query", [quality.rule_metrics, raw.scan_eml_files, raw.complete_eml_report]
)
def test_replies_are_prefiltered_and_validated_before_shuffle(
    spark, sample_dir, as_if_large, capsys, written_plans, query
):
    plans = get_query_plan(query(spark, sample_dir), capsys) + "".join(written_plans)
    assert "bit_or(" in plans
    assert not re.search("content#|body_text|response#", get_shuffled_columns(plans))


@pytest.mark.parametrize(
    ("kind", "job"), [("eml", scan.scan_eml), ("mbox", scan.scan_mbox)]
)
def test_files_are_parsed_without_shuffling_or_caching_content(
    spark, tmp_path, as_if_large, written_plans, kind, job
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / f"a.{kind}").write_bytes(awkward.MESSAGES["plain"])
    assert job(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 1
    plans = "".join(written_plans)
    assert not re.search("content#|piece#|body_text", get_shuffled_columns(plans))
    assert "InMemoryRelation" not in plans


def test_prefilter_drops_unmatched_rows_without_shuffle_above_broadcast_threshold(
    spark, as_if_large, capsys
):
    wide_df = spark.range(200_000).withColumn("body_text", col("id").cast("string"))
    filtered_df = prefilter(wide_df, spark.range(0, 200_000, 5), "id")
    assert filtered_df.filter("id % 5 = 0").count() == 40_000
    assert filtered_df.count() < 40_100
    assert "body_text" not in get_shuffled_columns(get_query_plan(filtered_df, capsys))


@pytest.mark.parametrize(("most_words", "most_strangers"), [(64, 0.02), (8, 0.4)])
def test_bloom_filter_scales_with_key_count_up_to_size_limit(
    spark, monkeypatch, most_words, most_strangers
):
    monkeypatch.setattr("lurewatch.operators.bloom.FILTER_ROWS", 256)
    monkeypatch.setattr("lurewatch.operators.bloom.MAX_WORDS_PER_ROW", most_words)
    candidates_df, rejected_df = split_by_membership(
        spark.range(150_000), spark.range(50_000), "id"
    )
    assert candidates_df.filter("id < 50000").count() == 50_000
    assert (
        0
        < candidates_df.count() - 50_000
        == 100_000 - rejected_df.count()
        < most_strangers * 100_000
    )


@pytest.mark.parametrize("key", ["id", "md5(string(id))"])
def test_small_batch_prunes_state_table_scan(spark, tmp_path, configure, key):
    configure({"spark.sql.adaptive.enabled": False})
    state = Table(spark, str(tmp_path), key=["key"])
    state.write(
        spark.range(600_000).repartition(4).selectExpr(f"{key} AS key", "id"), 0
    )
    batch_df = spark.range(7, 600_000, 250_000).selectExpr(f"{key} AS key")
    affected_df = read_affected_rows(state, batch_df)
    assert sorted(row.id for row in affected_df.collect()) == [7, 250_007, 500_007]
    parquet_scan = (
        affected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert parquet_scan.metrics().apply("numOutputRows").value() <= 100_000


def test_time_range_filter_uses_separate_range_for_late_row(spark, monkeypatch):
    monkeypatch.setattr("lurewatch.streaming.incremental.RANGES_PER_READ", 2)
    hourly_df = spark.range(1000).withColumn("at", timestamp_seconds(col("id") * 3600))
    predicate = time_range_filter(hourly_df.filter("id IN (3, 990, 991, 994)"), "at")
    assert [row.id for row in hourly_df.filter(predicate).collect()] == [
        3,
        990,
        991,
        992,
        993,
        994,
    ]


def test_score_filter_does_not_duplicate_search_expressions(
    spark, sample_dir, configure, capsys
):
    configure({SEARCH_SETTING: "builtin"})
    plan = get_query_plan(
        filter_high_risk_mails(load(spark, sample_dir, "mails")), capsys
    )
    assert plan.count("paypal") == plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_messages_are_parsed_once(spark, sample_dir, capsys):
    assert (
        get_query_plan(raw.hidden_html_links(spark, sample_dir), capsys).count(
            "unpack("
        )
        == 1
    )


def test_lookup_distributes_hot_key_across_partitions_and_preserves_rows(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    join_key = when(col("id") < 400_000, 0).when(col("id") < 450_000, col("id"))
    facts_df = spark.range(500_000).withColumn("key", join_key)
    lookup_df = spark.range(440_000).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    joined_df = lookup(facts_df, lookup_df, ["key"], "left")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("found"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_stats, strict=True)
    assert (sum(row_counts), sum(match_counts)) == (500_000, 440_000)
    assert max(row_counts) < 200_000


def test_lookup_distributes_null_keys_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts_df = spark.range(10_000).withColumn("key", when(col("id") < 10, col("id")))
    joined_df = lookup(
        facts_df, spark.range(5).selectExpr("id AS key", "1 AS found"), ["key"], "left"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("found"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_stats, strict=True)
    assert (sum(row_counts), sum(match_counts)) == (10_000, 5)
    assert max(row_counts) < 3000


@pytest.mark.parametrize("block_size", [None, 7])
def test_running_aggregates_span_block_boundaries(spark, block_size):
    values = [random.Random(n).randrange(-9, 9) for n in range(200)]
    rows = [
        {"g": group, "n": n, "v": v} for group in "ab" for n, v in enumerate(values)
    ]
    block = floor(col("n") / block_size) if block_size else None
    series_df = create_df(spark, "g string, n int, v int", rows)
    running_df = with_running_aggregates(
        series_df, ["g"], ["n"], {"sum": "v"}, {"max": "v"}, block
    )
    actual = collect_rows(running_df.orderBy("g", "n"))
    assert [row["sum"] for row in actual] == [0, *accumulate(values[:-1])] * 2
    assert [row["max"] for row in actual] == [None, *accumulate(values[:-1], max)] * 2


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain_edges = [(n, n + 1) for n in range(1000)]
    star_edges = [(5000, n) for n in range(5001, 6000)]
    edges = [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-3, -4), (-9, -9)]
    components_df = connected_components(
        create_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    )
    component_stats = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .collect()
    )
    expected = [(-4, -3, 2), (-2, -1, 2), (0, 1000, 1001), (5000, 5999, 1000)]
    assert sorted(row[1:] for row in component_stats) == expected


def test_throttles_alerts_for_high_and_low_volume_senders(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(5)
    rows, expected = [], {}
    for sender, mean_gap in zip(
        "abcdef", [3, 60, 900, 1800, 3600, 20_000], strict=True
    ):
        seconds, cooldown_end = 0, None
        for _ in range(20_000 if mean_gap == 3 else 2000):
            seconds += rng.randrange(5) * mean_gap // 2 + rng.choice([0, 0, 1])
            if cooldown_end is None or seconds >= cooldown_end:
                alert_mail_id = len(rows)
                cooldown_end = seconds + 3600
            expected[alert_mail_id] = expected.get(alert_mail_id, -1) + 1
            rows.append(
                dict(mail_id=len(rows), sender_address=sender, received_at=at(seconds))
            )
    schema = "mail_id bigint, sender_address string, received_at timestamp, score int"
    high_risk_df = create_df(spark, schema, rows)
    alerts = by_key(throttle_alerts(high_risk_df), "mail_id")
    assert {mail_id: row["suppressed"] for mail_id, row in alerts.items()} == expected


def test_multi_hour_burst_is_preaggregated_before_block_sort(spark, monkeypatch):
    monkeypatch.setattr("lurewatch.operators.alerts.MAX_BLOCK_INSTANTS", 100)
    burst_df = spark.range(9000).select(
        col("id").alias("mail_id"),
        lit("bulk").alias("sender_address"),
        timestamp_seconds("id").alias("received_at"),
        lit(70).alias("score"),
    )
    # Add other senders so that the burst is a very small fraction of all mail.
    background_df = spark.range(9000, 300_000).selectExpr(
        "id", "string(id)", "timestamp_seconds(0)", "70"
    )
    alerts_df = throttle_alerts(burst_df.union(background_df)).filter(
        "sender_address = 'bulk'"
    )
    suppressed = {row["mail_id"]: row["suppressed"] for row in collect_rows(alerts_df)}
    assert suppressed == {0: 3599, 3600: 3599, 7200: 1799}
    assert (
        spark.read.parquet(*alerts_df.inputFiles())
        .filter("sender_address = 'bulk'")
        .count()
        == 3
    )
