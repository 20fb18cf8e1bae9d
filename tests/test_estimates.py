"""Test that sketch estimates match exact results within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from lurewatch.operators.model_audit import LATENCY_QUANTILES
from lurewatch.operators.sketches import (
    MIN_LINK_FREQUENCY,
    build_daily_reach_sketches,
    estimate_frequent_links,
    estimate_total_reach,
)
from lurewatch.plans import insights, model
from tests.support import (
    assert_same_rows,
    by_key,
    make_model_response,
    create_df,
    mail,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    write_rows,
)


def test_host_reach_approximates_exact_distinct_counts(spark, data_dir):
    mails_by_id = {row["mail_id"]: row for row in read_table_rows(data_dir, "mails")}
    sender_counts = {
        row["host"]: row["sender_count"]
        for row in run_duckdb_query(data_dir, "link_hosts")
    }
    mails_by_host = defaultdict(list)
    for link in run_duckdb_query(data_dir, "mail_links"):
        mails_by_host[link["host"]].append(mails_by_id[link["mail_id"]])
    estimates = by_key(insights.approx_host_reach(spark, data_dir), "host")
    assert set(estimates) == set(sender_counts)
    for host, row in estimates.items():
        assert row["active_days"] == len(
            {m["received_at"].date() for m in mails_by_host[host]}
        )
        assert (
            abs(
                row["approx_mailboxes"]
                - len({m["mailbox_id"] for m in mails_by_host[host]})
            )
            <= 1
        )
        assert abs(row["approx_senders"] - sender_counts[host]) <= 1


def test_total_reach_deduplicates_mailboxes_across_days(spark):
    mails_df = spark.range(150_000).select(
        (col("id") % 50_000).alias("mailbox_id"),
        timestamp_seconds(col("id") * 2).alias("received_at"),
        lit("<>").alias("sender"),
        lit("http://wide.example").alias("body_text"),
    )
    [row] = collect_rows(estimate_total_reach(build_daily_reach_sketches(mails_df)))
    assert (row["active_days"], row["approx_senders"]) == (4, 0)
    assert row["approx_mailboxes"] == pytest.approx(50_000, rel=0.05)


def test_frequent_links_are_exact_within_sketch_capacity(spark, data_dir):
    pairs = {
        (link["mail_id"], link["url"])
        for link in run_duckdb_query(data_dir, "mail_links")
    }
    expected = [
        {"url": url, "approx_mails": count, "total_pairs": len(pairs)}
        for url, count in Counter(url for _, url in pairs).items()
        if count >= MIN_LINK_FREQUENCY * len(pairs)
    ]
    assert_same_rows(insights.approx_frequent_links(spark, data_dir), expected)


def test_frequent_links_meet_error_bounds_beyond_sketch_capacity(spark):
    rng = random.Random(3)
    urls = [
        [f"http://a.example/{int(rng.paretovariate(0.5))}", f"http://b.example/{n}"]
        for n in range(60_000)
    ]
    mails = [mail(n, " ".join(pair * 2)) for n, pair in enumerate(urls)]
    exact_counts = Counter(url for pair in urls for url in pair)
    total_pairs = exact_counts.total()
    estimates = by_key(
        estimate_frequent_links(create_df(spark, "mails", mails + mails[:1] * 999)),
        "url",
    )
    assert {
        url for url, count in exact_counts.items() if count >= 0.002 * total_pairs
    } <= set(estimates)
    for url, row in estimates.items():
        assert exact_counts[url] >= 0.001 * total_pairs
        assert abs(row["approx_mails"] - exact_counts[url]) <= 0.001 * total_pairs
        assert row["total_pairs"] == total_pairs


def test_frequent_links_is_empty_when_mails_have_no_links(spark):
    assert (
        collect_rows(estimate_frequent_links(create_df(spark, "mails", [mail(1)])))
        == []
    )


def test_response_latency_quantiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(4)
    latencies = {
        "big": sorted(rng.randrange(-50, 10**6) / 8 for _ in range(20_000)),
        None: [2.5],
    }
    first_responses = [
        (name, latency) for name, values in latencies.items() for latency in values
    ]
    responses = [
        make_model_response(n, n, "any", latency, model_name=name)
        for n, (name, latency) in enumerate(first_responses)
    ]
    responses += [
        make_model_response(-1, 0, "later", 10**7),
        make_model_response(-2, 1, None, -99, error_code="timeout"),
    ]
    write_rows(
        tmp_path / "mails.parquet",
        "mails",
        [mail(n) for n in range(len(first_responses))] * 2,
    )
    write_rows(tmp_path / "model_responses.parquet", "model_responses", responses)
    estimates = by_key(model.approx_answer_wait(spark, str(tmp_path)), "model_name")
    for name, values in latencies.items():
        row, n = estimates[name or "(unknown)"], len(values)
        assert row["mail_count"] == n
        for column, q in LATENCY_QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]
