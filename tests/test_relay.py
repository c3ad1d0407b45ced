import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from batchmine.operators.graph.edges import with_self_loops
from batchmine.operators.graph.reach import DEFAULT_PRECISION, approx_hop_plot
from batchmine.plans.settings import ROWS_PER_TASK
from tests.support import collect_rows, get_shuffle_write_bytes, temporary_settings

EDGE_SCHEMA = "src bigint, dst bigint"


def test_full_sketches_are_not_shuffled_for_every_edge(spark, table):
    rng = random.Random(1)
    pairs = [(rng.randrange(15_000), rng.randrange(15_000)) for _ in range(90_000)]
    bytes_before = get_shuffle_write_bytes(spark)
    approx_hop_plot(table(EDGE_SCHEMA, pairs))
    assert 0 < (get_shuffle_write_bytes(spark) - bytes_before) / len(pairs) < 800


def test_sketch_unions_match_plain_join_with_small_blocks_and_skewed_destination(
    spark, table, as_if_huge
):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(500)] + [
        (vertex, 7) for vertex in range(300)
    ]
    with temporary_settings(spark, {ROWS_PER_TASK: "400"}):
        actual = sorted(
            collect_rows(approx_hop_plot(table(EDGE_SCHEMA, pairs), max_hops=3))
        )

    edges = with_self_loops(table(EDGE_SCHEMA, pairs))
    sketches = (
        edges.groupBy("dst")
        .agg(hll_sketch_agg("src", DEFAULT_PRECISION))
        .toDF("src", "sketch")
    )
    for _, estimate in actual:
        assert estimate == pytest.approx(
            sketches.agg(F.sum(hll_sketch_estimate("sketch") - 1)).first()[0], rel=0.01
        )
        sketches = (
            edges.join(sketches, "src")
            .groupBy("dst")
            .agg(hll_union_agg("sketch"))
            .toDF("src", "sketch")
        )
