"""Check that every query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.queries.crosscheck import crosscheck_sql, statements
from shelfline.queries.directory import discover_queries
from tests.support import assert_matches_sql, data_dir

QUERIES = discover_queries()
CROSSCHECKED_QUERIES = sorted(QUERIES.keys() & statements().keys())


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir, request):
    """Yield a future per selected comparison, run concurrently because small queries leave cores idle."""
    folders = {"sample": data_dir("sf0.001"), "awkward": awkward_dir}

    def compare(name, source):
        assert_matches_sql(
            QUERIES[name](spark, folders[source]), folders[source], crosscheck_sql(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["source"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward"])
@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_query_matches_reference_sql(comparisons, name, source):
    comparisons[name, source].result()


def test_every_sql_statement_is_used_by_a_crosscheck():
    combined_sql = "\n".join(map(crosscheck_sql, CROSSCHECKED_QUERIES))
    assert [name for name in statements() if f"{name} AS (" not in combined_sql] == []


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
