"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

A word starts as one row per byte. A recursive query joins the rows to the merge table and merges
each word's leftmost lowest-rank pair, until no mergeable pairs remain. Decoding joins ids to the
vocabulary and concatenates the tokens in order. Neither step requires a shuffle.
"""

import base64
import heapq
from collections import defaultdict
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.arrays import runs_to_binary, enumerate_runs, flatten_bytes, run_sums
from kerbsight.llm.tasks import annotate, sanitize_text
from kerbsight.llm.vocabularies import ID_BYTES, read_vocabulary
from kerbsight.llm.words import BYTE_LEVEL_PATTERN, WordCache, split_pre_tokens

# Each row holds a token and the next token. Merging the pair at `place` drops that row and writes
# the merged token into the adjacent rows. `choice` orders pairs by rank, then by position.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, place, token, following, finished) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL
    SELECT
        word,
        CASE WHEN place > chosen THEN place - 1 ELSE place END,
        CASE WHEN place = chosen + 1 THEN merged ELSE token END,
        CASE WHEN place = chosen - 1 THEN merged ELSE following END,
        chosen IS NULL
    FROM (FROM state WHERE NOT finished)
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS chosen
        FROM (
            SELECT word, min(rank * 4294967296 + place) AS choice
            FROM state JOIN merges USING (token, following)
            WHERE NOT finished
            GROUP BY word
        )
    ) USING (word)
    WHERE place IS DISTINCT FROM chosen
)
SELECT word, token FROM state WHERE finished ORDER BY word, place
"""

CONCATENATE_TOKENS_SQL = """
SELECT unhex(string_agg(digits, '' ORDER BY place)) AS decoded
FROM ids JOIN vocabulary USING (token)
"""

# The query rewrites a whole word for each merge, which is quadratic in the word's length.
MAX_QUERY_WORD_LENGTH = 512

_ROWS_PER_QUERY = 450_000
_SLICE_BYTES = 2 << 20


def encode(
    docs_df: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Add a `token_ids` column with the full text's ids as little-endian unsigned 32-bit integers.

    `ranks_path` is a `.tiktoken` file. Each match of `pattern` is encoded separately, and there are
    no special tokens. Null or empty text produces no ids. Rows are encoded independently.
    """
    ranks = _broadcast_ranks(docs_df, ranks_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(ranks.value).encode(texts, pattern)]

    return annotate(
        docs_df,
        encode_batch,
        "token_ids binary",
        sanitize_text(),
        slice_bytes=_SLICE_BYTES,
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from `token_ids`.

    The result is null if `token_ids` is null, ends in a truncated id, or contains an unknown id.
    """
    ranks = _broadcast_ranks(df, ranks_path)
    aligned_ids = F.when(F.length("token_ids") % ID_BYTES == 0, F.col("token_ids"))
    return annotate(
        df,
        lambda ids: [_get_codec(ranks.value).decode(ids)],
        "decoded binary",
        aligned_ids,
    )


def encode_and_decode(
    docs_df: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    ranks = _broadcast_ranks(docs_df, ranks_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(ranks.value)
        ids = codec.encode(texts, pattern)
        return [ids, codec.decode(ids)]

    schema = "token_ids binary, decoded binary"
    return annotate(
        docs_df, round_trip_batch, schema, sanitize_text(), slice_bytes=_SLICE_BYTES
    )


class Codec:
    """A BPE codec for one vocabulary, backed by in-memory DuckDB and reused within a worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 2, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._cache = WordCache(self._encode_words, capacity=350_000)

        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        self._store("merges", dict(zip(("token", "following", "rank"), columns)))
        tokens = np.array(list(ranks.values()), np.uint32)
        self._store(
            "vocabulary", {"token": tokens, "digits": [token.hex() for token in ranks]}
        )

    def encode(self, texts: pa.Array, pattern: str) -> pa.Array:
        """Encode each text as token ids. Merges run only for words not in the worker's cache."""
        return self._cache.ids_of_texts(split_pre_tokens(texts, pattern))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of ids to bytes, or to null if the row is null or has an unknown id."""
        data, byte_lengths = flatten_bytes(ids.fill_null(b""))
        tokens = data.copy().view("<u4")
        token_counts = byte_lengths // ID_BYTES
        table = pa.table(
            {"place": np.arange(len(tokens), dtype=np.int32), "token": tokens}
        )
        chunks = [np.empty(0, np.uint8)]
        for start in range(0, len(table), _ROWS_PER_QUERY):
            result = self._query(
                CONCATENATE_TOKENS_SQL, "ids", table.slice(start, _ROWS_PER_QUERY)
            )
            chunks.append(
                flatten_bytes(result["decoded"].combine_chunks().fill_null(b""))[0]
            )

        token_lengths = self._token_bytes.take(tokens, mode="clip")
        decoded = runs_to_binary(
            np.concatenate(chunks), run_sums(token_lengths, token_counts)
        )
        is_decodable = pc.and_(
            ids.is_valid(), run_sums(token_lengths == 0, token_counts) == 0
        )
        return pc.if_else(is_decodable, decoded, None)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word. A word in the vocabulary is one token, even if no merges produce it."""
        encoded = {b"": b""}
        batches = defaultdict(list)
        row_count = 0
        for word in map(str.encode, words):
            if word in self._ranks:
                encoded[word] = self._ranks[word].to_bytes(ID_BYTES, "little")
            elif len(word) > MAX_QUERY_WORD_LENGTH:
                encoded[word] = self._contract_long(word)
            elif word:
                batches[row_count // _ROWS_PER_QUERY].append(word)
                row_count += len(word)
        for batch in batches.values():
            encoded.update(zip(batch, self._contract(batch)))
        return [encoded[word.encode()] for word in words]

    def _contract(self, words: list[bytes]) -> list[bytes]:
        data, lengths = flatten_bytes(pa.array(words, pa.binary()))
        word_ids, positions = (
            column.astype(np.int32) for column in enumerate_runs(lengths)
        )
        tokens = self._byte_tokens[data]
        next_tokens = np.where(np.roll(positions, -1) > 0, np.roll(tokens, -1), -1)
        table = pa.table(
            {
                "word": word_ids,
                "place": positions,
                "token": tokens,
                "following": next_tokens,
            }
        )
        result = self._query(MERGE_PAIRS_SQL, "symbols", table)
        ids = result["token"].to_numpy().astype("<u4")
        return (
            runs_to_binary(ids, np.bincount(result["word"].to_numpy()))
            .to_numpy(False)
            .tolist()
        )

    def _contract_long(self, word: bytes) -> bytes:
        """Apply merges in the same order as the query, using a heap instead of a pass per merge."""
        size = len(word)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(word[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        ids = [self._ranks[word[start:end]] for start, end in enumerate(ends) if end]
        return np.array(ids, "<u4").tobytes()

    def _store(self, table_name: str, columns: dict) -> None:
        self._database.from_arrow(pa.table(columns)).create(table_name)

    def _query(self, statement: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        try:
            return self._database.sql(statement).to_arrow_table()
        finally:
            self._database.unregister(view_name)


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a `.tiktoken` file into a token-to-rank map. All 256 single bytes must be present."""
    fields = content.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    return ranks


def _broadcast_ranks(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_vocabulary(path))


@lru_cache(maxsize=1)
def _get_codec(content: str) -> Codec:
    return Codec(parse_ranks(content))
