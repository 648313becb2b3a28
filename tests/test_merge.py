"""Merge properties: replays change nothing, batching does not matter, NULL keys are one key."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from opslake.operators.merge import (append_events, conform_table, insert_if_absent, strip_order,
                                     upsert_columns, upsert_latest)
from opslake.schemas import UPDATE_COLUMNS
from opslake.sources.batches import append_batch, read_merged

SCHEMA = "k string, seq int, a string, b string"


def rows(df):
    return sorted((tuple(r) for r in strip_order(df).collect()), key=repr)


def test_last_change_wins_and_first_values_are_kept(spark):
    changes = spark.createDataFrame(
        [("x", 1, "a1", "b1"), ("x", 3, "a3", None), ("x", 2, "a2", "b2"), (None, 1, "n", "n")], SCHEMA)
    merged = upsert_columns(None, changes, ["k"], ["seq"], ["b"], order_only=["seq"])
    assert rows(merged) == sorted([("x", "a1", None), (None, "n", "n")], key=repr)


def test_replay_and_any_split_give_the_same_table(spark):
    data = [("x", i, f"a{i}", f"b{i}") for i in range(6)] + [("y", 9, "ay", None)]
    whole = upsert_latest(None, spark.createDataFrame(data, SCHEMA), ["k"], ["seq"],
                          order_only=["seq"])
    first = upsert_latest(None, spark.createDataFrame(data[3:], SCHEMA), ["k"], ["seq"],
                          order_only=["seq"])
    second = upsert_latest(first, spark.createDataFrame(data[:3], SCHEMA), ["k"], ["seq"],
                           order_only=["seq"])
    replay = upsert_latest(second, spark.createDataFrame(data[:3], SCHEMA), ["k"], ["seq"],
                           order_only=["seq"])
    assert rows(whole) == rows(second) == rows(replay)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.integers(0, 50)), min_size=1,
                max_size=12, unique_by=lambda t: t[1]),
       st.integers(1, 11))
def test_batches_in_any_order_match_one_load(spark, events, cut):
    data = [(k, s, f"a{s}", None if s % 3 == 0 else f"b{s}") for k, s in events]
    one = upsert_columns(None, spark.createDataFrame(data, SCHEMA), ["k"], ["seq"], ["b"],
                         order_only=["seq"])
    later = upsert_columns(None, spark.createDataFrame(data[cut:], SCHEMA), ["k"], ["seq"], ["b"],
                           order_only=["seq"]) if data[cut:] else None
    both = upsert_columns(later, spark.createDataFrame(data[:cut], SCHEMA), ["k"], ["seq"], ["b"],
                          order_only=["seq"])
    assert rows(one) == rows(both)


def test_insert_if_absent_keeps_stored_rows(spark):
    stored = upsert_latest(None, spark.createDataFrame([("x", 1, "old", "old")], SCHEMA), ["k"],
                           ["seq"], order_only=["seq"])
    new = spark.createDataFrame([("x", 2, "new", "new"), ("y", 1, "y1", "y1"), ("y", 0, "y0", "y0")],
                                SCHEMA)
    merged = insert_if_absent(stored, new, ["k"], ["seq"])
    assert sorted((r["k"], r["a"]) for r in merged.collect()) == [("x", "old"), ("y", "y0")]


def test_append_events_reload_adds_nothing_but_keeps_true_repeats(spark):
    ddl = "file string, sheet string, row_no int, v string"
    batch = spark.createDataFrame([("f", "s", 1, "a"), ("f", "s", 2, "a")], ddl)
    once = append_events(None, batch, ["file", "sheet", "row_no"])
    twice = append_events(once, batch, ["file", "sheet", "row_no"])
    assert twice.count() == 2


def test_conform_table_adds_defaults_and_rejects(spark):
    df = spark.createDataFrame([("1", None), (None, "x"), ("z", "y")], "id string, name string")
    ok, bad = conform_table(df, "id int, name string, flag boolean", {"flag": False}, ["id"])
    assert [tuple(r) for r in ok.collect()] == [(1, None, False)]
    assert sorted(r["reject_reason"] for r in bad.collect()) == ["bad id", "missing id"]


def test_stored_batches_merge_on_read_in_any_split_and_after_replays(spark, tmp_path):
    """Made-up accounts: the title follows the last landing, the login's DN stays the first one."""
    rows = [("ann", f"CN=Ann,OU={n}", f"title {n}", n) for n in range(1, 7)] + [("bob", "CN=Bob", None, 3)]
    schema = "sam_account string, distinguished_name string, title string, n int"
    whole = None
    for split in ([rows], [rows[:2], rows[2:], rows[:2]], [[r] for r in reversed(rows)]):
        path = f"{tmp_path}/{len(split)}"
        assert read_merged(spark, path, "ad_users") is None
        for batch in split:
            changes = spark.createDataFrame(batch, schema)
            append_batch(upsert_columns(None, changes, ["sam_account"], ["n"], UPDATE_COLUMNS["ad_users"]), path)
        found = sorted(map(tuple, read_merged(spark, path, "ad_users").select(
            "sam_account", "distinguished_name", "title").collect()))
        assert found == [("ann", "CN=Ann,OU=1", "title 6"), ("bob", "CN=Bob", None)]
