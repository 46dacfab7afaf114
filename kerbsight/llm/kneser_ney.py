"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) in sharded tables.

Tokens are UTF-8 bytes, so one model covers every script and nothing is out of vocabulary. Each text
is left-padded with `BOUNDARY` tokens and terminated by one. For a count c and its discount D,

    P(w | h) = (c(h w) - D(c(h w))) / c(h .) + backoff(h) * P(w | h without its first token)

where backoff(h) is the total discount for context h divided by c(h .). The highest order uses raw
counts. Lower orders use continuation counts: the number of distinct tokens preceding the n-gram.
The recursion ends in a uniform distribution.

An n-gram is packed into a long as a leading 1 bit followed by its bytes, so it needs no hashing and
its context and suffixes come from bit operations. The count tables are never collected to the
driver; n-grams are scored by joining against them.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import union_all
from kerbsight.llm.arrays import HashTable, run_offsets, run_sums
from kerbsight.llm.groups import sample_approx_rows
from kerbsight.llm.tasks import annotate, map_slices, sanitize_text
from kerbsight.sources.scratch import materialize

# A byte that never occurs in valid UTF-8.
BOUNDARY = b"\xff"

# Discounts for counts of 1, 2 and 3 or more, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Surprisal is summed in fixed-point nats, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class Model:
    """An n-gram model stored as one row per observed `context`.

    Each row has the `order`, the `backoff` weight and `shares`, a map from the next byte to its
    discounted probability.
    """

    contexts: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> Self:
        """Train a model on the full `text` of every row. With no text, the model is uniform."""
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")
        counts = [materialize(_count_ngrams(docs, order), "gram-counts")]
        for lower_order in range(order - 1, 0, -1):
            counts.append(
                counts[-1].groupBy(_ngram_suffix(lower_order).alias("gram")).count()
            )
        counts_by_order = (
            df.withColumn("order", F.lit(order - i)) for i, df in enumerate(counts)
        )
        ngrams = materialize(union_all(counts_by_order), "adjusted-counts")

        histogram = (
            ngrams.filter("count <= 4")
            .groupBy("order", F.col("count").alias("seen"))
            .count()
        )
        count_of_counts = Counter(
            {(n, freq): num_ngrams for n, freq, num_ngrams in histogram.collect()}
        )
        discount_table = [
            discounts([count_of_counts[n, freq] for freq in (1, 2, 3, 4)])
            for n in range(1, order + 1)
        ]
        discount = F.lit(discount_table)[F.col("order") - 1][
            F.least("count", F.lit(3)).cast("int") - 1
        ]
        discounted_entry = F.struct(
            F.col("gram").bitwiseAND(255), F.col("count") - discount
        )
        contexts = ngrams.groupBy(
            "order", F.shiftright("gram", 8).alias("context")
        ).agg(
            (F.sum(discount) / F.sum("count")).alias("backoff"),
            F.sum("count").alias("total"),
            F.map_from_entries(F.collect_list(discounted_entry)).alias("shares"),
        )
        discounted_probs = F.transform_values(
            "shares", lambda _, count: count / F.col("total")
        )
        contexts = contexts.withColumn("shares", discounted_probs).drop("total")
        return cls(materialize(contexts, "contexts"), order)

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the conditional `probability` of the last byte of distinct highest-order n-grams."""
        scored = ngrams.select("gram", F.lit(1 / 256).alias("probability"))
        for order in range(1, self.order + 1):
            contexts = self.contexts.filter(F.col("order") == order).drop("order")
            # Broadcast the shortest contexts: they would be hot keys, and there are at most 256.
            contexts = F.broadcast(contexts) if order <= 2 else contexts
            scored = scored.join(
                contexts,
                F.shiftright(_ngram_suffix(order), 8) == F.col("context"),
                "left",
            )
            discounted_prob = F.coalesce(
                F.try_element_at("shares", F.col("gram").bitwiseAND(255)), F.lit(0)
            )
            interpolated = discounted_prob + F.coalesce("backoff", F.lit(1)) * F.col(
                "probability"
            )
            scored = scored.select("gram", interpolated.alias("probability"))
        return scored

    def perplexities(
        self, docs: DataFrame, max_hot_ngrams: int = 1 << 20, sample_size: int = 20_000
    ) -> DataFrame:
        """Replace each row's `text` with its per-byte `perplexity`, which is null for empty text.

        Frequent n-grams would skew the join with the model and make up most of its rows, so up to
        `max_hot_ngrams` of them, picked from about `sample_size` documents, are scored first and
        broadcast. Only the remaining (cold) n-grams are shuffled. The hot/cold split never affects
        the result. Rows are scored independently, regardless of their id.
        """
        order = self.order
        sample_counts = _count_ngrams(
            sample_approx_rows(docs, sample_size), order
        ).filter("count > 1")
        frequent = materialize(sample_counts, "sampled-grams").orderBy(
            F.desc("count"), "gram"
        )
        hot_scores = self._surprises(frequent.limit(max_hot_ngrams)).toArrow()
        keys = hot_scores["gram"].to_numpy().view(np.uint64)
        values = hot_scores["surprise"].to_numpy()
        broadcast_scores = docs.sparkSession.sparkContext.broadcast(
            HashTable(keys, values, missing=-1)
        )

        hot_scored = annotate(
            docs.drop("perplexity", "_rest"),
            lambda texts: _score_hot_ngrams(texts, order, broadcast_scores.value),
            "_symbols long, _surprise long, _cold array<struct<gram: long, times: long>>",
            sanitize_text(),
        )
        hot_scored = hot_scored.drop("text").withColumn(
            "_row", F.monotonically_increasing_id()
        )
        hot_scored = materialize(hot_scored, "partly-scored")

        cold_ngrams = hot_scored.select("_row", F.inline("_cold"))
        cold_scores = materialize(
            self._surprises(cold_ngrams.select("gram").distinct()), "cold-grams"
        )
        cold_total = F.sum(F.col("times") * F.col("surprise")).alias("_rest")
        cold_total = (
            cold_ngrams.join(cold_scores, "gram").groupBy("_row").agg(cold_total)
        )
        nats = (F.col("_surprise") + F.coalesce("_rest", F.lit(0))) / _FIXED_POINT_SCALE
        perplexity = F.when(F.col("_symbols") > 1, F.exp(nats / F.col("_symbols")))
        scored = (
            hot_scored.drop("_cold")
            .join(cold_total, "_row", "left")
            .withColumn("perplexity", perplexity)
        )
        return scored.drop("_row", "_symbols", "_surprise", "_rest")

    def _surprises(self, ngrams: DataFrame) -> DataFrame:
        surprisal = F.round(-F.log("probability") * _FIXED_POINT_SCALE).cast("int")
        return self.probabilities(ngrams).select("gram", surprisal.alias("surprise"))


def discounts(count_of_counts: list[int]) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if all(count_of_counts):
        y = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * y * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(FALLBACK_DISCOUNTS)


def _ngram_suffix(order: int) -> Column:
    sentinel_bit = 1 << 8 * order
    return F.col("gram").bitwiseAND(sentinel_bit - 1) + sentinel_bit


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    texts = docs.filter("text != ''").select(sanitize_text())
    partial_counts = map_slices(
        texts, partial(_count_slice_ngrams, order), "gram long, count long", 4 << 20
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _count_slice_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_extract_ngrams(texts, order)[0], return_counts=True)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text token, and their count per text."""
    padded = [
        BOUNDARY * 7 + text + BOUNDARY for text in texts.cast(pa.binary()).to_pylist()
    ]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    data = b"".join(padded)
    # Take an 8-byte sliding window at every offset, then drop those that end in left padding.
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1).astype(np.int64)
    ngrams = np.delete(
        windows, (run_offsets(lengths)[1:-1, None] - np.arange(1, 8)).ravel()
    )
    ngrams &= (1 << 8 * order) - 1
    ngrams |= 1 << 8 * order
    return ngrams, lengths - 7


def _score_hot_ngrams(texts: pa.Array, order: int, hot_scores: HashTable) -> list:
    """Return each text's n-gram count, total hot n-gram surprisal, and cold n-grams with counts."""
    ngrams, lengths = _extract_ngrams(texts, order)
    surprisals = hot_scores.get(ngrams.view(np.uint64))
    misses = np.flatnonzero(surprisals < 0)
    surprisals[misses] = 0
    text_indices = np.searchsorted(run_offsets(lengths), misses, "right") - 1
    cold_ngrams = pa.table({"owner": text_indices, "gram": ngrams[misses]})
    cold_ngrams = cold_ngrams.group_by(["owner", "gram"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    text_indices, *fields = (
        column.to_numpy() for column in cold_ngrams.sort_by("owner").columns
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(fields, ["gram", "times"])
    return [
        lengths,
        run_sums(surprisals, lengths),
        pa.ListArray.from_arrays(offsets, entries),
    ]
