import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbsight.llm import queries
from kerbsight.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_into_pieces,
    pack,
    bin_pack_pool,
    tokenize,
)
from kerbsight.llm.vocabularies import vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_reference_encoder(vocab_name: str):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocab_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_contiguous_rows(rows, key_col: str, start_col: str) -> dict:
    """Group rows by `key_col`, assert that each group is contiguous and return the groups."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[start_col]):
        groups[row[key_col]].append(row)
    for group in groups.values():
        assert [row[start_col] for row in group] == [
            0,
            *accumulate(row.length for row in group[:-1]),
        ]
    return groups


def test_packs_each_sample_token_once_with_little_padding(
    spark, sample_dir, sample_texts
):
    encode = make_reference_encoder("word_bpe_49k.json")
    rows = queries.pack_documents(spark, sample_dir).collect()
    by_document = check_contiguous_rows(rows, "doc_id", "start")
    for doc_id, text in sample_texts.items():
        ids = np.array([*encode(text), 1], "<u4")
        assert sum(row.length for row in by_document[doc_id]) == len(ids)
        for row in by_document[doc_id]:
            assert (row.doc_tokens, row.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[row.start :][: row.length]),
            )
    sequence_lengths = [
        sum(row.length for row in group)
        for group in check_contiguous_rows(rows, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_instruction_packing_respects_all_limits_and_round_trips(spark):
    # Synthetic prompts and answers of widely varying lengths.
    rows = [
        (n, generate_text(n, 1 + n * 7 % 30), generate_text(-n, n * 5 % 40) or None)
        for n in range(120)
    ]
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=48)
    encode = make_reference_encoder("byte_bpe_50k.json")
    docs = make_documents_df(spark, rows, "question string")
    pieces = split_into_pieces(
        tokenize(docs, vocabulary_path("byte_bpe_50k.json"), 50256, "question"), limits
    )
    packed = pack(pieces, limits, pool_size=50)
    assert_same_rows(pack(pieces.repartition(3), limits, pool_size=50), packed)

    actual = {}
    for _, data, segments in assemble_sequences(packed, limits, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(data, "<u4").tolist(), sum(
            segment.length for segment in segments
        )
        assert (
            ids[n_tokens:] == [7] * (96 - n_tokens)
            and len(ids) == 96
            and len(segments) <= 3
        )
        assert sum(segment.loss_tokens for segment in segments) <= 48
        for offset, length, loss_tokens, doc_id, start in segments:
            actual |= {
                (doc_id, start + n): (ids[offset + n], n >= length - loss_tokens)
                for n in range(length)
            }
    assert actual == {
        (doc_id, n): (token, n >= len(encode(question)))
        for doc_id, answer, question in rows
        for n, token in enumerate([*encode(question), *encode(answer), 50256])
    }


def test_bin_packing_selects_piece_best_aligned_with_remaining_capacity():
    # The first piece uses most of the loss-token budget, so the next must have few loss tokens.
    lengths = np.array([6, 4, 6, 4])
    loss_tokens = np.array([6, 1, 1, 4])
    sequence_ids, offsets = bin_pack_pool(
        lengths, loss_tokens, SequenceLimits(tokens=10, segments=4, loss_tokens=7)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 0, 1, 1], [0, 6, 4, 0])
    with pytest.raises(ValueError, match="exceeds"):
        bin_pack_pool(lengths, loss_tokens, SequenceLimits(tokens=5))


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = edge_case_rows(800_000)
    encode = make_reference_encoder("word_bpe_49k.json")
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "start", "length", "step", "pool"
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed = queries.build_packing_plan(docs)
    assert_same_rows(packed.select("doc_id", "start", "ids_crc32"), expected)
    assert check_contiguous_rows(packed.collect(), "sequence_id", "offset")


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packing_plan(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_ids_do_not_create_oversized_pools(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    pieces = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id",
        "0L AS start",
        "1 + id % 700 AS length",
        "1L AS loss_tokens",
        "id AS number",
    )
    packed = pack(
        with_conflicting_columns(pieces, "pool", "piece", "count"), pool_size=100
    ).collect()
    assert sorted(row.number for row in packed) == list(range(3000))
    # Sequence IDs from the same pool are congruent modulo the number of pools.
    assert max(Counter(row.sequence_id % 30 for row in packed).values()) <= 200
