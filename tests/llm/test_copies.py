import pytest
from corpus import near_copies, without_common_lines, without_repeated_passages

from shelfwise.llm.common_lines import drop_common_lines
from shelfwise.llm.components import connected_components
from shelfwise.llm.near_copies import near_duplicate_groups
from shelfwise.llm.passages import COVER, PERIOD, remove_repeated_passages


def test_every_shift_meets_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("size", [32, 50])
def test_repeated_passages_equal_a_search_of_all_windows(docs, texts, size):
    cut = remove_repeated_passages(docs, size)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut.collect()}
    assert found == without_repeated_passages(texts, size)
    assert any(n for _, n, _ in found.values())
    assert "band" in cut.columns and cut.columns.count("n_words") == 1


def test_windows_shorter_than_the_period_are_refused(docs):
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, PERIOD)


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_equal_a_count_of_all_lines(docs, texts, keep_first):
    cut = drop_common_lines(docs, min_docs=10, keep_first=keep_first)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in cut.collect()}
    assert found == without_common_lines(texts, 10, keep_first)
    assert any(n for _, n, _ in found.values())


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_copies_equal_a_comparison_of_all_pairs(docs, texts, shingle):
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs, shingle, 80).collect()}
    assert found == near_copies(texts, shingle, 80)
    assert len({component for _, component, _ in found.values()}) < len(found) - 10


def test_repeated_rows_and_null_ids_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 60)]
    assert drop_common_lines(docs, min_docs=3).where("n_dropped = 1").count() == 3
    groups = sorted(tuple(r) for r in near_duplicate_groups(docs).collect())
    assert groups == [(1, 56, 1, True), (1, 56, 1, True), (2, 56, 1, False)]


def test_empty_tables_give_empty_results(no_docs):
    for result in (remove_repeated_passages(no_docs), drop_common_lines(no_docs), near_duplicate_groups(no_docs)):
        assert result.count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
