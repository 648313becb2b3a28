"""Which texts count as exactly one JSON object; the texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opslake.functions.messages import is_json_object

ONE_OBJECT = ['{}', '{"a":1}', ' {"a":1} \n', '{"a":[1,{"b":null}]}', '{"é":"]}"}']
OTHERS = [None, '', 'null', '"x"', '[1]', '[{"a":1}]', '{"a":1', '{"a":1} retry', '{"a":1}]', '{"a":1}] x', '{"a":1}} x',
          '{"a":1},2', '{"a":1},9', '{"a":1},10]', '{"a":1}{"b":2}', '{"a":1,"a":2}', '<html>']


@pytest.mark.parametrize("wanted,texts", [(True, ONE_OBJECT), (False, OTHERS)])
def test_is_json_object(spark, wanted, texts):
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert [r.t for r in found.collect() if r.ok != wanted] == []
