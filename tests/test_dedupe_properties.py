"""First-line-wins and the quarantine against a plain-Python version on generated feeds.

Generated feeds draw report ids from a small pool in which one id is as likely as all
the others together, so one id often holds a third of the lines or more. Lines are
valid or carry a bad date or an unknown district, and arrive in shuffled line order.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epiframe.operators.validation import choose_winners, partitions_by_id
from epiframe.plans.context import CaseData
from fixture import feed_row, raw_inputs

# Made-up feed lines: each kind maps to (district code, report date).
KINDS = {
    "valid_a": ("01001", "2020/03/01 00:00:00"),
    "valid_b": ("01002", "2020/03/05 00:00:00"),
    "bad_date": ("01001", "2020/02/30 00:00:00"),
    "unknown_district": ("99999", "2020/03/02 00:00:00"),
}
HOT_ID = 1

lines = st.lists(
    st.tuples(
        st.one_of(st.just(HOT_ID), st.integers(2, 6)),
        st.sampled_from(sorted(KINDS)),
        st.integers(0, 9),
    ),
    min_size=1,
    max_size=30,
)


def expected(feed):
    """(winning line per id, reason per rejected line) by direct reading of the rules."""
    reasons, valid = {}, {}
    for line_no, object_id, kind, _ in feed:
        if kind in ("bad_date", "unknown_district"):
            reasons[line_no] = kind
        else:
            valid.setdefault(object_id, []).append(line_no)
    winners = {object_id: min(nos) for object_id, nos in valid.items()}
    for object_id, nos in valid.items():
        for line_no in nos:
            if line_no != winners[object_id]:
                reasons[line_no] = "duplicate_id"
    return winners, reasons


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines, st.randoms(use_true_random=False))
def test_winners_and_rejects_match_plain_rules(spark, drawn, rnd):
    numbers = list(range(2, 2 + len(drawn)))
    rnd.shuffle(numbers)
    feed = [(n, object_id, kind, cases) for n, (object_id, kind, cases) in zip(numbers, drawn)]
    rows = [
        feed_row(object_id, KINDS[kind][0], "M", "A15-A34", KINDS[kind][1], cases, 0, 0, n)
        for n, object_id, kind, cases in feed
    ]
    data = CaseData(spark, raw_inputs(spark, feed_rows=rows))
    winners, reasons = expected(feed)
    got_winners = {r["object_id"]: r["line_no"] for r in data.feed.winners.collect()}
    got_reasons = {r["line_no"]: r["reason"] for r in data.feed.rejects.collect()}
    assert got_winners == winners
    assert got_reasons == reasons
    # Facts carry the winning line's own count, never a losing line's.
    cases_of = {n: cases for n, _, _, cases in feed}
    facts = {r["report_id"]: r["cases"] for r in data.facts.collect()}
    assert facts == {object_id: max(cases_of[n], 0) for object_id, n in winners.items()}


def test_hot_id_on_a_third_of_lines(spark):
    # Lines 3, 6, ..., 90 (30 of 90) all carry the hot id; every other line its own id.
    feed = [(n, HOT_ID if n % 3 == 0 else n, "valid_a", n % 5) for n in range(2, 92)]
    rows = [
        feed_row(object_id, KINDS[kind][0], "M", "A15-A34", KINDS[kind][1], cases, 0, 0, n)
        for n, object_id, kind, cases in feed
    ]
    data = CaseData(spark, raw_inputs(spark, feed_rows=rows))
    winners, reasons = expected(feed)
    assert {r["line_no"]: r["reason"] for r in data.feed.rejects.collect()} == reasons
    assert data.facts.count() == len(winners)
    assert sum(1 for r in reasons.values() if r == "duplicate_id") == 29


def test_lines_are_dealt_out_before_the_first_of_each_id_is_picked(spark):
    lines = spark.range(100).selectExpr("id % 7 as object_id", "id as line_no", "'x' as group_id", "cast(null as string) as reason")
    winners = choose_winners(lines.coalesce(1))
    plan = winners._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(object_id#\d+L, line_no#\d+L,", plan)
    assert {(r.object_id, r.line_no) for r in winners.collect()} == {(i, i) for i in range(7)}


def test_lines_of_rare_ids_are_moved_once_in_partitions_of_bounded_size(spark):
    lines = spark.range(4000).selectExpr("id % 3000 as object_id", "id as line_no", "cast(null as string) as reason")
    partitions = partitions_by_id(lines.select("object_id"), lines_per_partition=100)
    winners = choose_winners(lines, partitions)
    assert partitions == 40
    assert winners._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert winners.rdd.getNumPartitions() == 40
    assert {(r.object_id, r.line_no, r.valid_lines) for r in winners.collect()} == {(i, i, 1 + (i < 1000)) for i in range(3000)}


def test_an_id_on_very_many_lines_is_not_dealt_out_by_id_alone(spark):
    ids = spark.range(4000).selectExpr("if(id % 3 = 0, 1, if(id % 7 = 0, null, id)) as object_id")
    assert partitions_by_id(ids, lines_per_partition=1000) is None
    assert partitions_by_id(ids, lines_per_partition=2000) == spark.sparkContext.defaultParallelism
