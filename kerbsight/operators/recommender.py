"""Predict how likely a target segment is to be full and recommend the least occupied alternatives.

Requests are never cross-joined with all segments. The ranking depends only on a request's slot, so
segments are ranked once per slot and truncated to a shortlist of the maximum search depth plus one.
The alternatives for any target are the top entries of that shortlist, excluding the target itself.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kerbsight.frames import ensure_min_partitions
from kerbsight.functions.lookups import look_up
from kerbsight.operators.forecaster import Forecaster
from kerbsight.operators.forest import Forest
from kerbsight.operators.joins import lookup_join
from kerbsight.operators.outlook import (
    all_slots,
    score_distinct_ratios,
    expand_segments_to_slots,
)
from kerbsight.operators.profiles import (
    explode_week_maps,
    join_week_maps,
    ratio_or_fallback,
    build_week_maps,
    lookup_week_cell,
)
from kerbsight.operators.requests import SEARCH_DEPTHS, with_iso_weekday
from kerbsight.schemas import (
    CONTEXT_FEATURES,
    PROBABILITY,
    RATIO,
    RESPONSE_FIELD_TYPES,
    SEGMENT,
    SLOT_KEY,
    WEEK_HOUR_KEY,
)
from kerbsight.sources.scratch import materialize

SHORTLIST_LENGTH = max(depth or 0 for depth in SEARCH_DEPTHS.values()) + 1
SHOWN_DECIMALS = 4

# A 1-in-N sample of segments is ranked first to set the cutoff for pruning the rest.
_INITIAL_CANDIDATE_COUNT = 64

# Estimated row size: a map of twelve 4-byte months to 8-byte probabilities, plus the join keys.
_YEAR_ROW_BYTES = 12 * 12 + 80

# HTTP status code for each response status.
STATUS_CODES = {
    "ok": 200,
    "unknown_segment": 404,
    "invalid_request": 422,
    "not_ready": 503,
}


@dataclass(frozen=True)
class Recommender:
    """Reusable lookup tables for answering checked requests with one forecaster.

    A target's probability is looked up by ratio in `scores` if set, or otherwise computed by
    `forest` from the context features in `weeks`. If neither is set, the ratio is used directly.
    """

    weeks: DataFrame
    shortlists: DataFrame
    scores: DataFrame | None = None
    forest: Forest | None = None

    @classmethod
    def from_profile(cls, profile: DataFrame) -> Self:
        """Build a recommender that uses the historical ratio as the probability."""
        week_maps = materialize(build_week_maps(profile), "weeks")
        candidates = explode_week_maps(week_maps).withColumn(PROBABILITY, F.col(RATIO))
        return cls(week_maps, _build_shortlists(candidates, WEEK_HOUR_KEY))

    @classmethod
    def with_shared_context(
        cls,
        forecaster: Forecaster,
        slots: DataFrame | None = None,
        overrides: Mapping[str, float] | None = None,
    ) -> Self:
        """Score all segments with the default context, for `slots` or for all slots if omitted."""
        if forecaster.forest is None:
            return cls.from_profile(forecaster.profile)
        slots = all_slots(forecaster.profile.sparkSession) if slots is None else slots
        week_maps = materialize(build_week_maps(forecaster.profile), "weeks")
        scores = score_distinct_ratios(forecaster, slots, {PROBABILITY: overrides})
        # Equal ratios score the same and ties are broken by id, so only the lowest ids can qualify.
        ratio_keys = [*WEEK_HOUR_KEY, RATIO]
        candidates = rank_least_occupied(
            _candidate_cells(week_maps), ratio_keys, RATIO, SHORTLIST_LENGTH
        )
        return cls(
            week_maps,
            _build_shortlists(candidates.join(scores, ratio_keys), SLOT_KEY),
            scores=scores,
        )

    @classmethod
    def with_own_context(
        cls, forecaster: Forecaster, slots: DataFrame, context: DataFrame
    ) -> Self:
        """Score each segment with its row of `context`, which must cover all known segments."""
        week_maps = build_week_maps(forecaster.profile).join(
            context.select(SEGMENT, *CONTEXT_FEATURES), SEGMENT
        )
        week_maps = materialize(week_maps, "weeks")
        candidates = _score_candidates(
            forecaster, ensure_min_partitions(week_maps), slots
        )
        return cls(
            week_maps, _build_shortlists(candidates, SLOT_KEY), forest=forecaster.forest
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by field name, enough to rebuild a recommender that has no `forest`."""
        tables = {
            "weeks": self.weeks,
            "shortlists": self.shortlists,
            "scores": self.scores,
        }
        return {name: table for name, table in tables.items() if table is not None}

    def forecasts(self) -> DataFrame:
        """Return the ratio, probability and shortlist rank of every known segment in every slot."""
        slot_keys = self.shortlists.drop("shortlist").columns
        ranks = self.shortlists.select(
            *slot_keys, F.posexplode(F.col("shortlist")[SEGMENT])
        ).select(
            *slot_keys,
            F.col("col").cast(self.weeks.schema[SEGMENT].dataType).alias(SEGMENT),
            (F.col("pos") + 1).alias("shortlist_rank"),
        )
        ranked_df = self._scored_grid().join(
            F.broadcast(ranks), [*slot_keys, SEGMENT], "left"
        )
        return ranked_df.select(
            SEGMENT, *SLOT_KEY, RATIO, PROBABILITY, "shortlist_rank"
        )

    def answer(self, checked: DataFrame) -> DataFrame:
        """Add `status`, the target's probability and `top_alternatives` to checked requests.

        The probability and alternatives are null unless the status is `ok`. The alternatives are
        also null if none were requested.
        """
        responses = self._quote(
            self._locate(ensure_min_partitions(checked) if self.forest else checked)
        )
        return responses.select(
            *checked.columns, "status", PROBABILITY, "top_alternatives"
        )

    def compare_weekday_numberings(self, checked: DataFrame) -> DataFrame:
        """Answer using ISO weekdays (Monday first) and flag changed responses with `differs`."""
        resolved_df = self._locate(checked)
        response = F.struct(PROBABILITY, "top_alternatives")
        baseline_df = self._quote(resolved_df).select(
            *resolved_df.columns, response.alias("usual_answer")
        )
        differs = F.when(
            F.col("status") == "ok", ~response.eqNullSafe(F.col("usual_answer"))
        )
        return self._quote(with_iso_weekday(baseline_df)).select(
            *checked.columns,
            "status",
            PROBABILITY,
            "top_alternatives",
            differs.alias("differs"),
        )

    def _locate(self, checked: DataFrame) -> DataFrame:
        """Add each request's `target`, its week map (null for unknown segments) and `status`."""
        has_string_ids = isinstance(self.weeks.schema[SEGMENT].dataType, StringType)
        targets = checked.withColumn(
            "target", F.col(SEGMENT if has_string_ids else "segment_number")
        )
        status = (
            F.when(F.isnotnull("problem"), "invalid_request")
            .when(F.isnull("week"), "unknown_segment")
            .otherwise("ok")
        )
        return join_week_maps(targets, self.weeks, "target", "left").withColumn(
            "status", status
        )

    def _quote(self, resolved_df: DataFrame) -> DataFrame:
        """Add the probability and `top_alternatives`. At most 2,016 shortlists are broadcast."""
        scored_df = self._score_targets(
            resolved_df.withColumns(ratio_or_fallback(lookup_week_cell()))
        )
        slot_keys = self.shortlists.drop("shortlist").columns
        alternatives = _without_segment(
            F.col("shortlist"), F.col("target").cast("string")
        )
        is_ok = F.col("status") == "ok"
        return scored_df.join(
            F.broadcast(self.shortlists), slot_keys, "left"
        ).withColumns(
            {
                PROBABILITY: F.when(is_ok, round_probability(F.col(PROBABILITY))),
                "top_alternatives": F.when(
                    is_ok, F.slice(alternatives, 1, F.col("search_depth"))
                ),
            }
        )

    def _scored_grid(self) -> DataFrame:
        """Score every segment in every slot.

        Precomputed monthly scores are joined as one map per cell and expanded after any shuffle.
        """
        week_maps = ensure_min_partitions(self.weeks)
        if self.scores is None:
            return self._score_targets(
                expand_segments_to_slots(week_maps, all_slots(week_maps.sparkSession))
            )
        join_keys = [*WEEK_HOUR_KEY, RATIO]
        month_entries = F.collect_list(F.struct("month", PROBABILITY))
        year_maps = self.scores.groupBy(*join_keys).agg(
            F.map_from_entries(month_entries).alias("year")
        )
        cells = lookup_join(
            explode_week_maps(week_maps),
            year_maps,
            join_keys,
            "left",
            row_bytes=_YEAR_ROW_BYTES,
        )
        grid = cells.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        return grid.withColumn(PROBABILITY, F.try_element_at("year", F.col("month")))

    def _score_targets(self, targets: DataFrame) -> DataFrame:
        if self.scores is not None:
            return lookup_join(targets, self.scores, [*SLOT_KEY, RATIO], "left")
        if self.forest is not None:
            # Rejected requests have missing features. Imputing them avoids a second scan.
            return self.forest.score(targets, missing=0.0)
        return targets.withColumn(PROBABILITY, F.col(RATIO))


def answer_not_ready(checked: DataFrame) -> DataFrame:
    """Build responses for checked requests received before any model was published."""
    schema = StructType.fromDDL(RESPONSE_FIELD_TYPES)
    status = F.when(F.isnotnull("problem"), "invalid_request").otherwise("not_ready")
    null_columns = {
        name: F.lit(None).cast(schema[name].dataType)
        for name in (PROBABILITY, "top_alternatives")
    }
    return checked.withColumns({"status": status, **null_columns})


def status_code(status: Column) -> Column:
    """Map a response status to its HTTP status code."""
    return look_up(status, STATUS_CODES)


def round_probability(probability: Column, decimals: int = SHOWN_DECIMALS) -> Column:
    """Round a probability half up for responses, with arithmetic consistent across engines."""
    return F.floor(probability * 10**decimals + 0.5) / 10**decimals


def rank_least_occupied(
    candidates: DataFrame, group_keys: Sequence[str], score_col: str, limit: int
) -> DataFrame:
    """Return the `limit` lowest-scoring segments per group, with `rank_no`, breaking ties by id.

    The limit is a literal, so Spark applies it within each task before the shuffle.
    """
    window = Window.partitionBy(*group_keys).orderBy(score_col, SEGMENT)
    ranked_df = candidates.withColumn("rank_no", F.row_number().over(window))
    return ranked_df.filter(F.col("rank_no") <= limit)


def _candidate_cells(week_maps: DataFrame) -> DataFrame:
    """Explode week maps into hourly cells, pruning most of the cells that have no history.

    Those cells all tie on the fallback ratio, so any whose id comes after a full shortlist of
    sampled ones is dropped without sorting. The choice of sample does not affect the shortlists.
    """
    sample_df = explode_week_maps(
        week_maps.filter(F.xxhash64(SEGMENT) % _INITIAL_CANDIDATE_COUNT == 0)
    )
    sample_df = rank_least_occupied(
        sample_df.filter("is_fallback"), WEEK_HOUR_KEY, RATIO, SHORTLIST_LENGTH
    )
    last_ranked_df = sample_df.filter(F.col("rank_no") == SHORTLIST_LENGTH)
    cutoffs = last_ranked_df.select(*WEEK_HOUR_KEY, F.col(SEGMENT).alias("mark"))
    cells = explode_week_maps(week_maps)
    joined_df = cells.join(F.broadcast(cutoffs), list(WEEK_HOUR_KEY), "left")
    exceeds_cutoff = F.col("is_fallback") & (F.col(SEGMENT) > F.col("mark"))
    return joined_df.filter(~F.coalesce(exceeds_cutoff, F.lit(False))).select(
        cells.columns
    )


def _score_candidates(
    forecaster: Forecaster, week_maps: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return scored segments that form a superset of each slot's shortlist.

    A sample is ranked first to set a cutoff: a segment that ranks behind a full shortlist cannot
    qualify. Its scoring stops as soon as that is certain, and it is never sorted. The choice of
    sample does not affect the shortlists.
    """
    if forecaster.forest is None:
        return forecaster.score(expand_segments_to_slots(week_maps, slots))
    is_sampled = F.xxhash64(SEGMENT) % _INITIAL_CANDIDATE_COUNT == 0
    columns = (*SLOT_KEY, PROBABILITY, SEGMENT)
    sample_df = forecaster.score(
        expand_segments_to_slots(week_maps.filter(is_sampled), slots)
    ).select(*columns)
    sample_df = materialize(
        rank_least_occupied(sample_df, SLOT_KEY, PROBABILITY, SHORTLIST_LENGTH),
        "first-heat",
    )
    sort_key = F.struct(PROBABILITY, SEGMENT)
    cutoffs = sample_df.filter(F.col("rank_no") == SHORTLIST_LENGTH).select(
        *SLOT_KEY, sort_key.alias("mark")
    )
    remaining_df = expand_segments_to_slots(week_maps.filter(~is_sampled), slots)
    remaining_df = remaining_df.join(F.broadcast(cutoffs), list(SLOT_KEY), "left")
    scored_df = forecaster.forest.score_up_to(
        remaining_df, F.nvl(F.col("mark")[PROBABILITY], F.lit(1.0))
    )
    qualifying_df = scored_df.filter(F.isnull("mark") | (sort_key < F.col("mark")))
    return sample_df.select(*columns).unionByName(qualifying_df.select(*columns))


def _without_segment(shortlist: Column, segment: Column) -> Column:
    """Remove a segment from a shortlist. Avoids `filter`, which does not support codegen."""
    position = F.array_position(shortlist[SEGMENT], segment).cast("int")
    remaining = F.array_remove(shortlist, F.get(shortlist, position - 1))
    return F.when(position > 0, remaining).otherwise(shortlist)


def _build_shortlists(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Collect each group's least occupied segments into a ranked array in the response format."""
    entry = F.struct(
        F.col(SEGMENT).cast("string").alias(SEGMENT),
        round_probability(F.col(PROBABILITY)).alias(PROBABILITY),
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("rank_no", entry.alias("entry")))
    )
    ranked_df = rank_least_occupied(
        candidates, group_keys, PROBABILITY, SHORTLIST_LENGTH
    )
    return ranked_df.groupBy(*group_keys).agg(
        sorted_entries["entry"].alias("shortlist")
    )
