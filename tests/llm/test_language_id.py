import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbsight.llm import queries
from kerbsight.llm.language_id import (
    identify_languages,
    learn_prototypes,
    letter_bits,
    compute_text_profiles,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    edge_case_rows,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (n, generate_text(n, 200, language), language)
        for n in range(5)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, None, "east"), (7, "1 2 3", "west"), (8, "unlabelled", None)]
    return learn_prototypes(
        make_documents_df(spark, rows + invalid_rows, "lang string")
    )


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    def encode_letter(letter, shift):
        bits = np.unpackbits(letter_bits(np.array([ord(letter)]), 256).view(np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 64 * shift)

    trigrams = Counter({" ab": 5, "ab ": 5, " bä": 1, "bä ": 1})
    expected = sum(
        math.ceil(math.sqrt(count))
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigrams.items()
    )
    profiles = compute_text_profiles(
        pa.array(["other", "Ab ab,ab  AB\nab 7Bä", ""]), 256
    )
    assert profiles[1].tolist() == expected.tolist() and not profiles[2].any()


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = queries.predict_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_returns_prediction_for_every_edge_case_row(spark, prototypes):
    assert prototypes.languages == ("north", "south")
    numeric_prefix_row = (101, "7 " * 700_000 + generate_text(3, 50, "north"))
    unseen_language_row = (102, "Совсем другой язык")
    rows = [*edge_case_rows(), numeric_prefix_row, unseen_language_row]
    result = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "_0"),
        prototypes,
    )
    assert result.columns == ["doc_id", "text", "_0", "odd.name", "lang_pred", "score"]
    predictions = result.drop("text").collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(rows)
    assert {by_id[n] for n in (0, 1, 2, 4)} == {("und", 0.0)}
    assert [by_id[n][0] for n in (99, 100, None, 101)] == [
        "south",
        "south",
        "south",
        "north",
    ]
    assert by_id[102][0] != "und" and by_id[102][1] < 0.1 < 0.5 < by_id[100][1]


def test_breaks_ties_alphabetically_by_language(spark):
    docs = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], "lang string"
    )
    actual = identify_languages(docs, learn_prototypes(docs)).select(
        "lang_pred", "score"
    )
    assert_same_rows(actual, [("a", 1.0)] * 2)


def test_handles_empty_input_and_empty_training_set(spark, prototypes):
    empty_df = make_documents_df(spark, [], "lang string")
    assert identify_languages(empty_df, prototypes).isEmpty()
    predictions = identify_languages(
        make_documents_df(spark, [(1, "text")]), learn_prototypes(empty_df)
    )
    assert_same_rows(predictions, [(1, "text", "und", 0.0)])
