"""Small cases for faults that only odd or large input shows. Rows are made up for the test."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from opslake.operators.ranking import global_rank
from opslake.plans import crm, monitoring, tickets
from opslake.sources.batches import append_batch


def test_ranks_of_many_rows_are_whole(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 40).alias("more"))
    ranked = global_rank(rows, [F.col("key").desc(), F.col("id")])
    found = ranked.select("rank", "key").orderBy("rank").toPandas()
    assert found["rank"].tolist() == list(range(1, 100_001))
    assert found["key"].is_monotonic_decreasing


def test_snapshots_must_be_one_object(spark):
    requests = ['{"id": "1"}', '{"id": "1"} trailing', '{"id": "2"}{"id": "3"}', "[1]", None,
                '{"id": "4", "created_time": {"value": 9223372036854775807}}']
    raw = spark.createDataFrame([(i, None, 1, r) for i, r in enumerate(requests)],
                                "seq bigint, fetched_at timestamp, page_no int, request string")
    good = tickets.normalize_tickets(tickets.parse_snapshots(raw)).collect()
    assert sorted((r.ticket_id, r.created_time) for r in good) == [(1, None), (4, None)]


def test_times_out_of_range_are_null(spark):
    value = spark.range(1).select(monitoring._timestamp(F.lit(9223372036854775807)).alias("t")).head()
    assert value.t is None


def test_role_counts_columns(spark):
    roles = spark.createDataFrame([("r", "n", "b", True)], "role_id string, role_name string, business_unit string, is_inherited boolean")
    links = spark.createDataFrame([("r", "u"), ("r", "v")], "role_id string, user_id string")
    counts = crm.role_user_counts(roles, links)
    assert counts.columns == ["role_name", "business_unit", "is_inherited", "user_count"]
    assert tuple(counts.head()) == ("n", "b", True, 2)


def test_a_table_that_cannot_be_written_raises(spark, tmp_path):
    with pytest.raises(PySparkException):
        append_batch(spark.range(1).select(F.expr("interval 1 month").alias("i"), F.expr("parse_json('1')").alias("i")), str(tmp_path / "t"))
