import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbsight.llm import definitions, queries, risk_control
from kerbsight.llm.quality_rules import apply_rules, calibrate_rules, with_text_counts
from kerbsight.llm.risk_control import (
    RiskLimit,
    binomial_p_value,
    propose_cutoffs,
    select_cutoffs,
)
from tests.builders import table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import edge_case_rows, make_documents_df, with_conflicting_columns

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_rules_drop_low_quality_and_keep_clean_sample_documents(
    spark, sample_dir, sample_quality
):
    result = queries.run_quality_rules(spark, sample_dir)
    assert_matches_sql(
        result.drop("kept", "broken_rule"), definitions.BASE_COUNTS_SQL, sample_dir
    )
    rows = result.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    confusion = Counter(
        (sample_quality.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_edge_case_counts_match_brute_force_and_only_base_checks_apply(spark):
    rows = [
        *edge_case_rows(),
        (101, "a b a b a\n \nx y\n \nx y\nx y \n"),
        (102, "b a"),
        (103, "b a b"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "n_words", "quality", "stratum"
    )
    counts = with_text_counts(docs.withColumn("lang", F.lit(None).cast("string")))
    labels = table(
        spark, "doc_id bigint, quality int", [(100, 0), (100, 1), (None, 1), (5, None)]
    )
    expected = [
        (doc_id, *brute_force.base_counts(text), doc_id in (100, None))
        for doc_id, text in rows
    ]
    result = apply_rules(counts, calibrate_rules(counts, labels))
    assert_same_rows(result.select("doc_id", *BASE_COUNT_COLUMNS, "kept"), expected)


def test_counts_uppercase_letterless_and_consecutive_duplicate_words(spark):
    row = with_text_counts(
        make_documents_df(spark, [(1, "STOP!! ÉTÉ go go go | 42 Go")])
    ).first()
    assert (row.n_upper_words, row.n_letterless_words, row.n_echo_words) == (2, 2, 2)


def test_empty_input_returns_no_rows(spark):
    counts = with_text_counts(make_documents_df(spark, [], "lang string"))
    labels = table(spark, "doc_id bigint, quality int", [])
    assert apply_rules(counts, calibrate_rules(counts, labels)).isEmpty()


@pytest.mark.parametrize(
    "rejected, tested", [(0, 0), (0, 59), (3, 200), (40, 40), (30, 900)]
)
def test_p_value_matches_binomial_cdf(rejected, tested):
    terms = (
        math.comb(tested, k) * 0.05**k * 0.95 ** (tested - k)
        for k in range(rejected + 1)
    )
    assert binomial_p_value(rejected, tested, 0.05) == pytest.approx(sum(terms))


def test_proposed_cutoffs_are_midpoints_between_distinct_values():
    values = np.array([[0, 1], [2, 1], [2, 1], [8, 1], [9, 1], [1, 5]], float)
    is_clean = np.array([True, True, False, False, False, False])
    assert propose_cutoffs(values, is_clean) == [
        [math.inf, math.inf],
        [5, math.inf],
        [5, 3],
    ]


def test_risk_limit_violation_rate_is_within_significance_level():
    # For uniform values, the cutoff at step n has a true rejection rate of n percent.
    rng = np.random.default_rng(0)
    candidates = [[1 - step / 100] for step in range(12)]
    rejection_rates = []
    for _ in range(1000):
        steps_passed = (rng.random((400, 1)) <= np.ravel(candidates)).sum(axis=1)
        certificate = risk_control.certify_cutoffs(
            candidates, Counter(steps_passed.tolist()), rate=0.049, level=0.05
        )
        rejection_rates.append(1 - certificate.cutoffs[0])
    assert (
        np.mean(np.array(rejection_rates) > 0.049) <= 0.05
        and np.mean(rejection_rates) > 0.02
    )


def test_cutoffs_are_validated_on_per_stratum_holdout(spark):
    # Low-quality rows score 1, as do 10% of the clean rows in "mixed". All other rows score 0.
    observations = spark.range(9000).selectExpr(
        "if(id < 4000, 'apart', if(id < 8000, 'mixed', string(id))) AS stratum",
        "id % 4 > 0 AS clean",
        "array(double(NOT clean OR stratum = 'mixed' AND id % 40 < 4)) AS values",
        "xxhash64(id) AS draw",
    )
    certificates = select_cutoffs(
        observations, 1, RiskLimit(max_fit_rows=1000)
    ).certificates
    cutoffs = {
        stratum: certificate.cutoffs for stratum, certificate in certificates.items()
    }
    assert cutoffs == {"apart": (0.5,), "mixed": (math.inf,), None: (0.5,)}
    holdout = observations.filter(F.col("clean") & (F.col("draw") >= -(2**63) // 3))
    assert (
        sum(certificate.tested for certificate in certificates.values())
        == holdout.count()
    )


def test_cutoffs_are_independent_of_driver_row_limit(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    observations = spark.range(4000).selectExpr(
        "if(id % 3 = 0, NULL, 'own') AS stratum",
        "id % 5 > 0 AS clean",
        "array(pmod(hash(id), 997) / 997 + if(id % 10 = 0, 0.98D, 0),"
        " pmod(hash(-id), 101) / 101 + if(id % 10 = 5, 0.99D, 0)) AS values",
        "xxhash64(id) AS draw",
    )
    actual = select_cutoffs(observations, 2, RiskLimit(max_fit_rows=20))
    assert actual == select_cutoffs(observations, 2, RiskLimit())
    assert all(
        max(actual.certificates[stratum].cutoffs) < 1.1 for stratum in ("own", None)
    )
