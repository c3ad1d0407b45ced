import pytest

from batchmine.llm.exact_dedup import find_exact_duplicates
from batchmine.llm.line_dedup import remove_repeated_lines
from batchmine.llm.sieve import apply_bloom_filter
from batchmine.plans.lineage import measure
from batchmine.plans.settings import BROADCAST_BYTES
from tests.llm.samples import generate_text
from tests.support import assert_same_rows, get_final_plan_operators, temporary_settings


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(100_000).selectExpr("id", "'own' AS block", "'own' AS words")
    with temporary_settings(spark, {BROADCAST_BYTES: "8000"}):
        filtered_df = apply_bloom_filter(
            df, measure(spark.range(0, 100_000, 50)), ["id"]
        )
        ids = [row.id for row in filtered_df.collect()]
        assert "hashpartitioning" not in get_final_plan_operators(filtered_df)
    assert filtered_df.dtypes == df.dtypes
    assert set(range(0, 100_000, 50)) <= set(ids) and len(set(ids)) == len(ids) < 5000


@pytest.mark.parametrize(
    ("keys", "limit"), [(0, 0), (10, 8000), (10, 0), (100_000, 8000)]
)
def test_bloom_filter_is_skipped_when_not_beneficial(spark, keys, limit):
    df = spark.range(5)
    with temporary_settings(spark, {BROADCAST_BYTES: str(limit)}):
        assert apply_bloom_filter(df, measure(spark.range(keys)), ["id"]) is df


def test_finds_exact_and_near_duplicates_with_heavily_loaded_bloom_filter(
    spark, documents
):
    originals = [(n, generate_text(n, 12)) for n in range(400)]
    duplicates = [(n + 1000, text) for n, text in originals[:60]]
    near_duplicates = [(n + 2000, text + "!") for n, text in originals[60:120]]
    docs = documents([*originals, *duplicates, *near_duplicates])
    with temporary_settings(spark, {BROADCAST_BYTES: "400"}):
        dropped_df = (
            find_exact_duplicates(docs)
            .mark(docs)
            .where("NOT kept")
            .select("doc_id", "keep_id")
        )
        assert_same_rows(dropped_df, [(n, n + 1000) for n in range(60)])
        assert_same_rows(
            remove_repeated_lines(docs).where("text != ''").select("doc_id", "text"),
            originals,
        )
