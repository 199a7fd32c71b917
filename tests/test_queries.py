"""Check built-in batch queries against reference SQL. See ``test_streaming`` for streaming queries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlore.plans.limits import SHUFFLED_TABLE_BYTES
from cartlore.queries import (
    inputs_sql,
    itemsets_sql,
    recommendations_sql,
    rules_sql,
    streams_sql,
)
from cartlore.queries.catalog import all_queries
from cartlore.queries.common import read_minable_baskets
from cartlore.queries.recommendations import document_word_recommendations
from tests.support import plain
from tests.support.duck import assert_matches_sql
from tests.support.frames import make_frame, collect_rows, shuffled_columns
from tests.support.rough import write_edge_case_dataset

BATCH_SQL = {
    name: getattr(module, name.upper())
    for name in all_queries()
    for module in (inputs_sql, itemsets_sql, recommendations_sql, rules_sql)
    if hasattr(module, name.upper())
}
# Approximate, heuristic and ML queries are tested against Python references or held-out data.
QUERIES_WITHOUT_SQL = {
    "allocate_limited_offers",
    "approx_itemset_reach",
    "approx_set_size_quantiles",
    "compressing_pattern_set",
    "document_word_recommendations",
    "latent_factor_recommendations",
    "learned_similar_items",
    "offer_acceptance_model",
    "profile_segments",
    "sampled_itemsets",
    "stream_approx_frequent_pairs",
}


@pytest.fixture(scope="module")
def comparisons(spark, sample_data, tmp_path_factory, request):
    """Yield a future per selected test, run concurrently because planning dominates small queries."""
    data_dirs = {
        "plain": sample_data / "sf0.001",
        "rough": tmp_path_factory.mktemp("rough"),
    }
    write_edge_case_dataset(data_dirs["plain"], data_dirs["rough"])

    def compare(name, tables):
        data_dir = str(data_dirs[tables])
        assert_matches_sql(
            all_queries()[name](spark, data_dir), BATCH_SQL[name], data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BATCH_SQL)
@pytest.mark.parametrize("tables", ["plain", "rough"])
def test_query_matches_reference_sql(comparisons, request, name, tables):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", ["frequent_itemsets", "threshold_sweep"])
def test_prefiltering_infrequent_items_preserves_results(
    spark, sample_data, limits, name
):
    limits({SHUFFLED_TABLE_BYTES: 0})
    data_dir = str(sample_data / "sf0.001")
    assert "item_ids" not in shuffled_columns(
        read_minable_baskets(spark, data_dir, 0.092)
    )
    assert_matches_sql(all_queries()[name](spark, data_dir), BATCH_SQL[name], data_dir)


def test_every_query_has_test_coverage():
    streaming_queries = {
        name for name in all_queries() if hasattr(streams_sql, name.upper())
    }
    assert set(all_queries()) == {*BATCH_SQL, *streaming_queries, *QUERIES_WITHOUT_SQL}


def test_recommends_words_missing_from_each_document(spark, tmp_path):
    # The texts are synthetic test data.
    tokens_by_text = {
        "The cat, the HAT.": ["the", "cat", "hat"],
        "the cat2sat": ["the", "cat", "sat"],
        "caf\N{LATIN SMALL LETTER E WITH ACUTE} the hat": ["caf", "the", "hat"],
        "\N{KELVIN SIGN}it cat": ["kit", "cat"],
        "kit H\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}hat": ["kit", "hi", "hat"],
        "kit the": ["kit", "the"],
    }
    documents_df = make_frame(
        spark, "doc_id long, text string", enumerate([*tokens_by_text, None, "", "42"])
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    rules = plain.rules(plain.itemsets(list(tokens_by_text.values()), 0.1))
    expected = [
        (doc_id, 0, *plain.best_item(tokens, rules))
        for doc_id, tokens in enumerate(tokens_by_text.values())
    ]
    assert (
        sorted(collect_rows(document_word_recommendations(spark, str(tmp_path), 0.1)))
        == expected
    )
