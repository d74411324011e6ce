"""Properties: upsert is idempotent for non-null keys; text survives CSV."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from courtstats.operators.merge import upsert

_runs = itertools.count()

keys = st.lists(st.integers(min_value=1, max_value=8), min_size=0, max_size=8, unique=True)


@settings(max_examples=10, deadline=None)
@given(target_keys=keys, source_keys=keys, value=st.integers(min_value=0, max_value=5))
def test_upsert_is_idempotent_for_non_null_keys(spark, target_keys, source_keys, value):
    target = spark.createDataFrame([(k, k) for k in target_keys], "player_id bigint, pts int")
    source = spark.createDataFrame([(k, value) for k in source_keys], "player_id bigint, pts int")
    once = upsert(target, source, "player_id")
    twice = upsert(once, source, "player_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    expected = {k: k for k in target_keys} | {k: value for k in source_keys}
    assert sorted((r.player_id, r.pts) for r in once.collect()) == sorted(expected.items())


# Text without line breaks: commas, quotes, edge spaces and any Unicode letters.
texts = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\n\r\u2028\u2029\x85"), max_size=12
)
