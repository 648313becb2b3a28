"""The equi-join rewrites of substring and hyphen matches equal the naive matches."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from opslake.plans.identity import first_word, laptop_by_name_word

# Made-up names and assignees over a tiny alphabet, so substrings collide often.
names = st.lists(st.text(alphabet="abA ", max_size=6), min_size=1, max_size=6)
assignees = st.lists(st.tuples(st.text(alphabet="ab A-", max_size=9),
                               st.text(alphabet="xyz", min_size=1, max_size=3)),
                     min_size=1, max_size=6)


@settings(max_examples=10, deadline=None)
@given(names, assignees)
def test_name_word_match_equals_brute_force(spark, display_names, laptops):
    words_df = (spark.createDataFrame([(n,) for n in display_names], "display_name string")
                .select(first_word(F.col("display_name")).alias("word"))
                .where(F.col("word").isNotNull()).distinct())
    lap_df = spark.createDataFrame(laptops, "assigned_to string, asset_tag string")
    got = {r["word"]: r["laptop_asset_tag"] for r in
           laptop_by_name_word(lap_df, words_df).join(words_df, "word").collect()}
    want = {}
    for n in display_names:
        w = n.split(" ")[0].lower()
        if not w:
            continue
        tags = [t for a, t in laptops if w in a.lower()]
        if tags:
            want[w] = min(tags)
    assert got == want
