import random

from kerbsight.llm import queries
from kerbsight.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from kerbsight.llm.suffix_array import SuffixArray
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)


def as_rows(results: dict) -> list[tuple]:
    return [(doc_id, *result) for doc_id, result in results.items()]


def test_suffix_array_ranks_lcp_and_matches_agree_with_brute_force(spark, as_if_large):
    rng = random.Random(4)
    strings = ["a" * 19, "a" * 16 + "b", "ab" * 9, "ab" * 9, "z"]
    strings += ["".join(rng.choices("aabc", k=rng.randint(1, 14))) for _ in range(40)]
    suffixes = {
        100 * n + start: text[start:]
        for n, text in enumerate(strings)
        for start in range(len(text))
    }
    rows = [(pos, len(suffix), suffix[0]) for pos, suffix in suffixes.items()]
    suffix_array = SuffixArray.build(
        table(spark, "position bigint, remaining int, symbol string", rows)
    )

    ranks = dict(suffix_array.suffixes().select("position", "rank").collect())
    alphabet = "".join(
        dict.fromkeys(suffixes[pos][0] for pos in sorted(ranks, key=ranks.get))
    )
    sorted_suffixes = sorted(
        suffixes.values(), key=lambda suffix: list(map(alphabet.index, suffix))
    )
    assert ranks == {
        pos: sorted_suffixes.index(suffix) for pos, suffix in suffixes.items()
    }

    expected_lcp = [
        0,
        *map(brute_force.common_prefix, sorted_suffixes, sorted_suffixes[1:]),
    ]
    assert_same_rows(
        suffix_array.lcp_array().drop("position"),
        [(n, expected_lcp[n]) for n in {*ranks.values()}],
    )

    def find_longest_match(pos):
        return max(
            brute_force.common_prefix(suffixes[pos], suffixes[other_pos])
            * (other_pos < pos)
            for other_pos in suffixes
        )

    assert_same_rows(
        suffix_array.earlier_matches(block=5),
        [(pos, find_longest_match(pos)) for pos in suffixes],
    )


def test_line_dedup_matches_brute_force_on_sample(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    expected = brute_force.remove_repeated_passages(texts, min_chars=50, min_lines=1)
    assert_same_rows(queries.deduplicate_lines(spark, data_dir), as_rows(expected))


def test_runs_are_maximal_and_may_overlap(spark):
    texts = ["a b c", "b c d e", "x a b c d e y c"]
    docs = make_documents_df(
        spark, enumerate(text.replace(" ", "\n") for text in texts)
    )
    actual = find_repeated_runs(docs, min_lines=2).drop("version")
    assert_same_rows(actual, [(1, 0, 2), (2, 1, 3), (2, 2, 4)])


def test_keeps_only_first_occurrence_of_short_boilerplate_line(spark):
    # Synthetic 30-character footer.
    footer = "Sign up for our weekly letter."
    texts = [f"top {n}\n{footer}\nmiddle {n}\n\n \t\nend {n}" for n in range(300)]
    expected = [(n, f"top {n}\nmiddle {n}\n\n \t\nend {n}", 1) for n in range(1, 300)]
    result = remove_repeated_runs(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(result, [(0, texts[0], 0), *expected])


def test_short_line_dedup_uses_document_frequency_not_occurrence_count(spark):
    rows = [(n, f"in nine\nin ten\nown {n}\nin nine") for n in range(1, 10)]
    rows += [rows[-1], rows[-1]]
    expected = [(n, f"in nine\nown {n}\nin nine", 1) for n, _ in rows]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(0, "in ten\nown\nin ten"), *rows]),
        "_common",
        "blank",
    )
    result = remove_repeated_runs(docs).select("doc_id", "text", "removed_lines")
    assert_same_rows(result, [(0, "in ten\nown", 1), *expected])


def test_handles_edge_case_rows(spark):
    passage = "a passage of some length\n\n}"
    long_line = "y" * 2_000_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, passage),
        (20, f"own\n{passage}\nagain\n\n}}"),
        *[(21, f"only in a repeated row\n{passage}")] * 2,
        (22, f"first\n{passage}"),
        (22, f"{passage}\nsecond"),
        (None, passage),
        (23, "\n".join([long_line, *["chorus"] * 600, "end"])),
        (24, long_line),
    ]
    expected = [
        *((doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (-5, passage, 0),
        (20, "own\nagain\n\n}", 3),
        *[(21, "only in a repeated row", 3)] * 2,
        (22, "first", 3),
        (22, "second", 3),
        (None, passage, 0),
        (23, f"{long_line}\nchorus\nend", 599),
        (24, "", 1),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "removed_lines", "version", "lines", "_runs"
    )
    result = remove_repeated_runs(docs, min_chars=20)
    assert_same_rows(result.select("doc_id", "text", "removed_lines"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents_df(spark, [])).isEmpty()
