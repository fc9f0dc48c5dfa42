"""Different implementations of one rule must agree."""

import math
import os

import pytest
from captionflow.operators import mentions as mn
from captionflow.plans.context import Context
from captionflow.sources import schemas


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_join_matching_equals_inline_matching(spark, small):
    ctx = Context(spark, small)
    silver = ctx.stored_silver
    inline = mn.segment_entities(silver, ctx.labels, keys=ctx.lexicon_keys)
    joined = mn.segment_entities(silver, ctx.labels, keys=None, span=ctx.entity_span)
    def rows(df):
        return sorted((r.video_id, r.seq, tuple(r.entities)) for r in df.collect())
    assert rows(inline) == rows(joined)


def _runs_schema():
    from captionflow.sources import schemas
    return schemas.without(schemas.RUNS, "run_id")
