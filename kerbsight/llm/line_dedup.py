"""Deduplication of repeated runs of lines, using a suffix array over line ids.

Matching runs rather than single lines preserves blank lines and short lines that a few texts share
by chance, while still removing them from within a copied passage. Text shared by many documents is
boilerplate regardless of length. A run cannot occur in more documents than any of its lines, so
per-line document frequency is enough to find all such text.

Lines are hashed to 128-bit ids during the scan. A unique line cannot be part of a repeat, so only
the segments between unique lines enter the suffix array. Texts are shuffled once, to join them with
their removal candidates.
"""

from bisect import bisect_left
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.llm.groups import with_group_aggregates
from kerbsight.llm.suffix_array import SuffixArray
from kerbsight.llm.tasks import annotate, materialize_steps, sanitize_text
from kerbsight.sources.scratch import materialize


def remove_repeated_runs(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_documents: int = 10
) -> DataFrame:
    """Remove runs of lines that occurred earlier from `text`, and add a `removed_lines` count.

    Lines are split on line feeds and compared exactly. A run needs at least `min_lines` lines. It
    is removed entirely if it has at least `min_chars` characters, excluding line feeds. In shorter
    runs, only non-blank lines that occur in at least `min_documents` documents are removed.
    "Earlier" means in a document with a smaller `doc_id`, or starting on a previous line of the
    same one, so the first occurrence of every line is kept.

    Every row is returned: fully duplicated text becomes empty, and null text stays null. Rows with
    the same id and text are treated as one document and get the same result; different texts under
    one id are ordered by hash. Rows with a null id are not deduplicated.
    """

    def find_removal_candidates() -> DataFrame:
        symbols = _build_line_symbols(docs)
        key_exprs = ("doc_id AS _id", "version AS _version")
        runs = _find_maximal_runs(symbols, min_lines)
        matches = runs.selectExpr(
            *key_exprs, "array(first_line, lines) AS _runs"
        ).unionByName(
            _find_common_lines(symbols, min_documents).selectExpr(
                *key_exprs, "line AS _common"
            ),
            allowMissingColumns=True,
        )
        sorted_lists = (
            F.sort_array(F.collect_list(name)).alias(name)
            for name in ("_runs", "_common")
        )
        return matches.groupBy("_id", "_version").agg(*sorted_lists)

    candidates = materialize_steps(docs.sparkSession, "cuts", find_removal_candidates)
    join_condition = F.expr("doc_id = _id AND xxhash64(text) = _version")
    joined = docs.drop(*candidates.columns).join(candidates, join_condition, "left")

    def deduplicate_batch(*columns: pa.Array) -> list:
        rows = zip(*(column.to_pylist() for column in columns))
        return list(zip(*(_remove_runs_from_text(*row, min_chars) for row in rows)))

    inputs = (
        F.when(F.isnotnull("text"), sanitize_text()),
        F.col("_runs"),
        F.col("_common"),
    )
    return annotate(
        joined, deduplicate_batch, "text string, removed_lines long", *inputs
    ).drop(*candidates.columns)


def find_repeated_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Return the maximal runs of lines that occurred earlier.

    The columns are `doc_id`, `version` (the hash of the document's text), `first_line` (zero-based)
    and `lines`. A maximal run cannot be extended in either direction, but may overlap the next.
    """
    return materialize_steps(
        docs.sparkSession,
        "runs",
        lambda: _find_maximal_runs(_build_line_symbols(docs), min_lines),
    )


def _build_line_symbols(docs: DataFrame) -> DataFrame:
    return materialize(
        _with_string_positions(_find_repeated_lines(docs)), "line-symbols"
    )


def _find_maximal_runs(symbols: DataFrame, min_lines: int) -> DataFrame:
    matches = symbols.join(SuffixArray.build(symbols).earlier_matches(), "position")
    doc_window = Window.partitionBy("doc_id", "version").orderBy("line")
    is_maximal = F.col("match") >= F.lag("match", default=0).over(doc_window)
    return (
        matches.withColumn("maximal", is_maximal)
        .filter(F.col("maximal") & (F.col("match") >= max(min_lines, 1)))
        .selectExpr(
            "doc_id", "version", "CAST(line AS long) AS first_line", "match AS lines"
        )
    )


def _find_common_lines(symbols: DataFrame, min_documents: int) -> DataFrame:
    """Return all occurrences of non-blank lines found in at least `min_documents` documents."""
    return with_group_aggregates(
        symbols.filter("NOT blank").select("doc_id", "version", "line", "symbol"),
        ["symbol"],
        F.count_distinct("doc_id", "version").alias("documents"),
        spread_by="doc_id",
        refine=lambda groups: groups.filter(F.col("documents") >= min_documents),
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.split(sanitize_text(), "\n").alias("lines"),
    )
    lines = texts.select(
        "doc_id", "version", F.posexplode("lines").alias("line", "content")
    )
    line_hash = F.unhex(F.md5("content"))
    is_blank = ~F.col("content").rlike(r"\S")
    lines = lines.withColumns({"symbol": line_hash, "blank": is_blank}).drop("content")
    return with_group_aggregates(
        materialize(lines, "lines"),
        ["symbol"],
        F.count("*").alias("copies"),
        spread_by="doc_id",
        refine=lambda symbols: symbols.filter("copies > 1").drop("copies"),
    )


def _with_string_positions(lines: DataFrame) -> DataFrame:
    """Add `position`, increasing by document and line, and the lines `remaining` in the segment."""
    doc_keys = ("doc_id", "version")
    segment_id = F.col("line") - F.row_number().over(
        Window.partitionBy(*doc_keys).orderBy("line")
    )
    last_line = F.max("line").over(Window.partitionBy(*doc_keys, "stretch"))
    return (
        lines.distinct()
        .repartitionByRange(*doc_keys)
        .withColumn("stretch", segment_id)
        .withColumn("remaining", last_line - F.col("line") + 1)
        .sortWithinPartitions(*doc_keys, "line")
        .withColumn("position", F.monotonically_increasing_id())
        .drop("stretch")
    )


def _remove_runs_from_text(
    text: str | None,
    runs: list[list[int]] | None,
    common_lines: list[int] | None,
    min_chars: int,
) -> tuple[str | None, int]:
    """Remove long runs, and `common_lines` within short runs. Return (text, removed line count).

    Both lists are sorted: `runs` holds (first line, length), and `common_lines` holds line numbers.
    """
    if not runs:
        return text, 0
    lines = text.split("\n")
    char_offsets = [0, *accumulate(map(len, lines))]
    keep_mask, removed_until = [True] * len(lines), 0
    for first_line, length in runs:
        end = first_line + length
        if char_offsets[end] - char_offsets[first_line] >= min_chars:
            start = max(first_line, removed_until)
            keep_mask[start:end], removed_until = [False] * (end - start), end
        else:
            for line in common_lines[
                bisect_left(common_lines, first_line) : bisect_left(common_lines, end)
            ]:
                keep_mask[line] = False
    return "\n".join(compress(lines, keep_mask)), keep_mask.count(False)
