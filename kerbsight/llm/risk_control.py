"""Cutoffs with a finite-sample bound on false rejections ("Learn then Test", Angelopoulos et al.).

Labelled rows are split into a fit set and a larger holdout set. For each stratum, the fit set is
used to propose increasingly strict cutoffs. These are tested in order on the holdout set with the
exact binomial test, and the last one before the first failure is selected. Fixed-sequence testing
needs no multiple-testing correction within a stratum; Bonferroni correction is used across strata.

With probability `confidence`, no stratum's false rejection rate therefore exceeds
`false_rejection`, provided the labelled rows are a random sample. If there are too few labels to
establish the bound, nothing is rejected.
"""

import json
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.sources.scratch import materialize, scope
from kerbsight.totals import running_totals

MAX_STEPS = 16


@dataclass(frozen=True)
class RiskLimit:
    """The false rejection bound and its calibration settings.

    One third of the labelled rows, with no size cap, is the fit set; the rest is the holdout set.
    Strata with fewer than `min_fit_rows` clean fit rows are pooled into one stratum. The search
    runs on the driver for up to `max_fit_rows` rows and on the cluster above that, with the same
    result.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    max_fit_rows: int = 50_000
    min_fit_rows: int = 100


@dataclass(frozen=True)
class Certificate:
    """A stratum's cutoffs, the number of clean holdout rows they rejected, and the p-value."""

    cutoffs: tuple[float, ...]
    rejected: int
    tested: int
    p_value: float


@dataclass(frozen=True)
class Cutoffs:
    """Certificates keyed by stratum. The `None` key holds the pooled one for all other strata."""

    certificates: dict[str | None, Certificate]

    def of(self, stratum: Column) -> Column:
        """Return the stratum's cutoffs as an array of inclusive upper bounds."""
        cutoffs = {
            name: certificate.cutoffs for name, certificate in self.certificates.items()
        }
        return _look_up_by_stratum(stratum, cutoffs, "array<double>")


def select_cutoffs(
    observations: DataFrame, num_rules: int, limit: RiskLimit
) -> Cutoffs:
    """Calibrate on rows of `stratum`, `clean`, `values` (one per rule) and a random `draw`."""
    with scope(observations.sparkSession):
        observations = materialize(observations, "observations")
        in_fit_set = F.col("draw") < -(2**63) // 3
        sequences = _propose_by_stratum(
            observations.filter(in_fit_set), num_rules, limit
        )
        pass_counts = _count_steps_passed(
            observations.filter(~in_fit_set).filter("clean"), sequences
        )

    level = (1 - limit.confidence) / len(sequences)
    return Cutoffs(
        {
            name: certify_cutoffs(
                sequence, pass_counts[name], limit.false_rejection, level
            )
            for name, sequence in sequences.items()
        }
    )


def propose_cutoffs(values: np.ndarray, is_clean: np.ndarray) -> list[list[float]]:
    """Build a sequence of cutoffs that starts by accepting all rows and tightens one rule per step.

    Each step maximizes true rejections / (false rejections + 1), with the cutoff midway between two
    adjacent values. The sequence ends when no step rejects more low-quality rows than clean rows.
    """
    sequence = [[math.inf] * values.shape[1]]
    while len(sequence) <= MAX_STEPS and len(values) > 1:
        order = np.argsort(-values, axis=0, kind="stable")
        sorted_values = np.take_along_axis(values, order, axis=0)
        false_rejects = np.cumsum(is_clean[order], axis=0)[:-1]
        true_rejects = np.cumsum(~is_clean[order], axis=0)[:-1]
        scores = np.where(
            (sorted_values[:-1] > sorted_values[1:]) & (true_rejects > false_rejects),
            true_rejects / (false_rejects + 1),
            0,
        )
        if not scores.any():
            break
        row, rule = np.unravel_index(scores.argmax(), scores.shape)
        cutoff = float(sorted_values[row : row + 2, rule].mean())
        sequence.append([*sequence[-1][:rule], cutoff, *sequence[-1][rule + 1 :]])
        passing = values[:, rule] <= cutoff
        values = values[passing]
        is_clean = is_clean[passing]
    return sequence


def certify_cutoffs(
    sequence: list, pass_counts: Counter, rate: float, level: float
) -> Certificate:
    """Certify the last step before the first failed test. `pass_counts` counts rows by steps passed."""
    certificate = Certificate(tuple(sequence[0]), 0, pass_counts.total(), 0.0)
    for step, cutoffs in enumerate(sequence[1:], start=1):
        rejected = certificate.rejected + pass_counts[step]
        p_value = binomial_p_value(rejected, certificate.tested, rate)
        if p_value > level:
            break
        certificate = Certificate(tuple(cutoffs), rejected, certificate.tested, p_value)
    return certificate


def binomial_p_value(rejected: int, tested: int, rate: float) -> float:
    """Return the exact P(X <= `rejected`) for X ~ Binomial(`tested`, `rate`).

    The p-value is below a significance level if and only if the Clopper-Pearson upper bound at that
    level is below `rate`.
    """
    counts = np.arange(rejected)
    log_ratios = np.log((tested - counts) / (counts + 1) * rate / (1 - rate))
    log_terms = tested * math.log1p(-rate) + np.concatenate(
        ([0], np.cumsum(log_ratios))
    )
    return min(1.0, float(np.exp(np.logaddexp.reduce(log_terms))))


def _propose_by_stratum(
    fit_df: DataFrame, num_rules: int, limit: RiskLimit
) -> dict[str | None, list]:
    """Return the `propose_cutoffs` sequence for each large stratum and for the pooled remainder."""
    clean_counts = (
        fit_df.filter(F.col("clean") & F.isnotnull("stratum"))
        .groupBy("stratum")
        .count()
    )
    large_strata = clean_counts.filter(F.col("count") >= limit.min_fit_rows)
    strata = [*(row.stratum for row in large_strata.collect()), None]
    group = _look_up_by_stratum(
        F.col("stratum"), {name: [i] for i, name in enumerate(strata)}, "array<int>"
    )
    fit_df = fit_df.select(group[0].alias("group"), "clean", "values")
    if fit_df.count() > limit.max_fit_rows:
        return dict(zip(strata, _propose_distributed(fit_df, len(strata), num_rules)))
    group_ids, is_clean, values = (
        column.combine_chunks() for column in fit_df.toArrow().columns
    )
    values, is_clean = values.flatten().to_numpy().reshape(
        -1, num_rules
    ), is_clean.to_numpy(False)
    masks = (group_ids.to_numpy() == group_id for group_id in range(len(strata)))
    return {
        name: propose_cutoffs(values[mask], is_clean[mask])
        for name, mask in zip(strata, masks)
    }


def _propose_distributed(
    fit_df: DataFrame, num_groups: int, num_rules: int
) -> list[list[list[float]]]:
    """Run the `propose_cutoffs` search on all groups at once, collecting one row per group per step."""
    sequences = [[[math.inf] * num_rules] for _ in range(num_groups)]
    active_groups = range(num_groups)
    for _ in range(MAX_STEPS):
        current_cutoffs = {
            str(group): sequences[group][-1] for group in active_groups
        } | {None: []}
        passes = _passes_cutoffs(
            _look_up_by_stratum(F.col("group"), current_cutoffs, "array<double>")
        )
        with scope(fit_df.sparkSession):
            steps = _find_best_steps(
                fit_df.filter(F.col("group").isin(*active_groups) & passes)
            ).collect()
        for group, rule, cutoff in steps:
            previous = sequences[group][-1]
            sequences[group].append([*previous[:rule], cutoff, *previous[rule + 1 :]])
        active_groups = [step.group for step in steps]
        if not active_groups:
            break
    return sequences


def _find_best_steps(df: DataFrame) -> DataFrame:
    """Return the rule and cutoff of the best next step for each group that has one."""
    values = df.select("group", "clean", F.posexplode("values").alias("rule", "value"))
    value_counts = values.groupBy("group", "rule", "value").agg(
        F.count_if("clean").alias("clean"), F.count("*").alias("rows")
    )
    cumulative = running_totals(
        value_counts, ["group", "rule"], F.desc("value"), ["clean", "rows"]
    )
    rejected = F.col("rows_so_far")
    false_rejects = F.col("clean_so_far")
    true_rejects = rejected - false_rejects
    sort_key = F.struct(
        -true_rejects / (false_rejects + 1),
        rejected,
        "rule",
        F.col("value").alias("above"),
    )
    candidates = cumulative.filter(
        (rejected < F.col("rows_total")) & (true_rejects > false_rejects)
    )
    best_steps = candidates.groupBy("group").agg(F.min(sort_key).alias("best"))
    best_steps = best_steps.select("group", "best.rule", "best.above")
    passing_values = values.join(F.broadcast(best_steps), ["group", "rule"]).filter(
        "value < above"
    )
    return passing_values.groupBy("group", "rule").agg(
        (F.max("above") + F.max("value")) / 2
    )


def _passes_cutoffs(step: Column) -> Column:
    return ~F.array_contains(
        F.zip_with("values", step, lambda value, cutoff: value > cutoff), True
    )


def _count_steps_passed(df: DataFrame, sequences: dict) -> dict[str | None, Counter]:
    """Count each stratum's rows by the number of steps they pass in its cutoff sequence."""
    named_strata = [name for name in sequences if name is not None]
    steps = _look_up_by_stratum(F.col("stratum"), sequences, "array<array<double>>")
    stratum_key = F.when(F.col("stratum").isin(named_strata), F.col("stratum"))
    steps_passed = df.select(
        stratum_key.alias("name"),
        F.size(F.filter(steps, _passes_cutoffs)).alias("steps"),
    )
    pass_counts = {name: Counter() for name in sequences}
    for name, num_passed, count in (
        steps_passed.groupBy("name", "steps").count().collect()
    ):
        pass_counts[name][num_passed] = count
    return pass_counts


def _look_up_by_stratum(stratum: Column, values: dict, value_type: str) -> Column:
    named_values = {name: value for name, value in values.items() if name is not None}
    lookup = F.from_json(F.lit(json.dumps(named_values)), f"map<string, {value_type}>")
    default = F.from_json(F.lit(json.dumps(values[None])), value_type)
    return F.coalesce(F.try_element_at(lookup, stratum.cast("string")), default)
