"""A distributed suffix array over many strings, with its longest-common-prefix (LCP) array.

The strings lie end to end, as one row per `symbol`, with its `position` and the number of symbols
`remaining` in its string, itself included. Positions are consecutive inside a string.

A suffix's `rank` is its place in the suffix array: the number of smaller suffixes, under some fixed
order of the symbols. Equal suffixes share a rank, and a string's end sorts before any symbol.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.frames import union_all
from kerbsight.llm.groups import (
    coalesce_if_small,
    with_group_aggregates,
    with_running_total,
)
from kerbsight.llm.tasks import map_groups
from kerbsight.sources.scratch import materialize

_SYMBOL_BANDS = 1 << 14

# A plan is optimised again after each of its joins, so a long chain of them is cut into parts.
_LEVELS_PER_PLAN = 3


@dataclass(frozen=True)
class SuffixArray:
    """The rounds of prefix doubling. Level k ranks suffixes by their first 2^k symbols.

    A string is `open` while one of its suffixes is still tied with another, and only then goes on
    to the next level. So a few long repeats add rounds, but those rounds are small.
    """

    levels: list[DataFrame]
    length: int

    @classmethod
    def build(cls, symbols: DataFrame) -> Self:
        """Rank by the first symbol, then by pairs of ranks, until no tie can be broken any more."""
        length = symbols.count()
        string = Window.partitionBy("string_end").orderBy("position")
        whole_string = string.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked, levels = _rank_by_symbol(symbols), []
        for span in (1 << k for k in count()):
            tied = (F.col("ties") > 1) & (F.col("remaining") > span)
            level = ranked.withColumn(
                "string_end", F.col("position") + F.col("remaining")
            ).select(
                *ranked.columns,
                F.when(tied, F.lead("rank", span).over(string)).alias("next_rank"),
                F.max(tied).over(whole_string).alias("open"),
            )
            levels.append(materialize(level, "ranks"))
            going_on = coalesce_if_small(levels[-1].filter("open").drop("open"))
            if going_on.isEmpty():
                return cls(levels, length)
            settled = going_on.filter("next_rank IS NULL").drop("next_rank")
            divided = _break_ties(going_on.filter("next_rank IS NOT NULL"), length)
            ranked = settled.unionByName(divided)

    def suffixes(self) -> DataFrame:
        """Every suffix's `position`, `remaining` and final `rank`."""
        finished = (level.filter("NOT open") for level in self.levels)
        return union_all(
            level.select("position", "remaining", "rank") for level in finished
        )

    def lcp_array(self) -> DataFrame:
        """For each distinct suffix: `rank`, first `position`, and `lcp` with the one ranked before.

        From the top level down, two suffixes skip 2^k symbols wherever their ranks there agree.
        """
        distinct = self.suffixes().groupBy("rank", "remaining")
        distinct = distinct.agg(
            F.min("position").alias("position"), F.count("*").alias("copies")
        )
        distinct = materialize(distinct, "distinct-suffixes")
        previous = distinct.selectExpr(
            "rank + copies AS rank",
            "position AS neighbour",
            "remaining AS neighbour_remaining",
        )
        pairs = distinct.join(previous, "rank", "left").selectExpr(
            "rank",
            "position",
            "neighbour",
            "least(remaining, coalesce(neighbour_remaining, 0)) AS shorter",
            "0L AS lcp",
        )
        pairs = materialize(pairs, "neighbours")

        # A pair joins in at the highest level that fits its shorter suffix.
        top_level = F.least(F.length(F.bin("shorter")), F.lit(len(self.levels))) - 1
        active = pairs.limit(0)
        for k, level in reversed(list(enumerate(self.levels))):
            span = 1 << k
            ranks = level.filter((F.col("ties") > 1) & (F.col("remaining") >= span))
            active = active.union(pairs.filter(top_level == k))
            for side in ("position", "neighbour"):
                lookup = ranks.selectExpr("position AS probe", f"rank AS {side}_rank")
                active = active.withColumn("probe", F.col(side) + F.col("lcp"))
                active = active.join(lookup, "probe", "left")
            agree = F.expr(
                f"position_rank = neighbour_rank AND lcp + {span} <= shorter"
            )
            skipped = F.col("lcp") + F.when(agree, span).otherwise(0)
            active = active.withColumn("lcp", skipped).select(pairs.columns)
            if k and k % _LEVELS_PER_PLAN == 0:
                active = materialize(active, "neighbours")
        return active.select("rank", "position", "lcp")

    def earlier_matches(self, block: int = 4096) -> DataFrame:
        """For each `position`, the `match`: the longest prefix that also starts somewhere earlier.

        Suffixes that share d symbols make an interval of the array with an LCP of d or more. The
        match is the depth of the deepest such interval that also holds an earlier position.
        Intervals are resolved inside blocks of ranks. Of those that cross a block's edge only the
        earliest suffix goes on, to blocks `block` times as wide, so no task sees a large one whole.
        """
        rows = self.lcp_array().withColumn("match", F.lit(0).cast("long"))
        schema = "rank long, position long, lcp long, match long, open boolean"
        resolved, width = [], 1
        while width < self.length:
            width *= block
            blocks = rows.withColumn("block", F.expr(f"rank DIV {width}")).groupBy(
                "block"
            )
            scanned = materialize(
                map_groups(blocks, _resolve_block, schema), "intervals"
            )
            resolved.append(scanned.filter("NOT open"))
            rows = scanned.filter("open").drop("open")
        firsts = union_all([*resolved, rows]).select("position", "match")
        # A suffix that is not the first of its rank has occurred in full.
        match = F.coalesce("match", "remaining").alias("match")
        return (
            self.suffixes().join(firsts, "position", "left").select("position", match)
        )


def _rank_by_symbol(symbols: DataFrame) -> DataFrame:
    """Ranks by the first symbol, and how many `ties` share each."""
    band = F.pmod(F.hash("symbol"), F.lit(_SYMBOL_BANDS))
    return with_group_aggregates(
        symbols.select("position", "remaining", "symbol"),
        ["symbol"],
        F.count("*").alias("ties"),
        spread_by="position",
        refine=lambda groups: with_running_total(
            groups, [], "ties", band, F.col("symbol")
        ),
    ).selectExpr("position", "remaining", "total - ties AS rank", "ties")


def _break_ties(tied: DataFrame, length: int) -> DataFrame:
    """Divide each rank's interval by `next_rank`.

    It is filled from its end, since suffixes that have run out keep their rank at its start.
    """
    band = F.expr(f"-next_rank DIV {math.isqrt(length) + 1}")
    return with_group_aggregates(
        tied,
        ["rank", "next_rank"],
        F.count("*").alias("part"),
        spread_by="position",
        refine=lambda parts: with_running_total(
            parts, ["rank"], "part", band, F.desc("next_rank")
        ),
    ).selectExpr("position", "remaining", "rank + ties - total AS rank", "part AS ties")


def _resolve_block(rows: pa.Table) -> pa.Table:
    """Improve each `match` from within the block, and mark as `open` the rows that must go on.

    The `lcp` of those becomes that with the open row before them. The last row is always open.
    """
    rows = rows.sort_by("rank")
    positions = rows["position"].to_pylist()
    lcps = rows["lcp"].to_pylist()
    from_left, open_left = _scan_lcp_intervals(positions, lcps)
    from_right, open_right = _scan_lcp_intervals(
        positions[::-1], [math.inf, *lcps[:0:-1]]
    )
    is_open = open_left | open_right[::-1]
    lcps = np.array(lcps)
    lcps[is_open] = np.minimum.reduceat(lcps, np.flatnonzero(np.roll(is_open, 1)))
    matches = np.maximum.reduce([rows["match"].to_numpy(), from_left, from_right[::-1]])
    columns = {"lcp": lcps, "match": matches, "open": is_open}
    return pa.table({"rank": rows["rank"], "position": rows["position"], **columns})


def _scan_lcp_intervals(
    positions: list[int], lcps: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's LCP with the nearest row before it that has an earlier position.

    Also, for each interval that reaches in over the block's edge, which row is its earliest.
    """
    matches = np.zeros(len(positions), np.int64)
    earliest_by_depth = {}
    stack = []
    for row, (position, depth) in enumerate(zip(positions, lcps)):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        if stack:
            matches[row] = depth
        elif depth:
            earliest_by_depth[depth] = row
        stack.append((position, depth))
    return matches, np.isin(np.arange(len(positions)), list(earliest_by_depth.values()))
