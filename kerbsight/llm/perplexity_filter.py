"""Classify document quality by comparing perplexity with other documents in the same language.

Each document is scored by a Kneser-Ney model trained on trusted text. Garbled text scores far above
the typical range for its language, and repetitive text far below it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.llm.groups import filter_by_ids
from kerbsight.llm.kneser_ney import Model
from kerbsight.llm.tasks import materialize_steps
from kerbsight.operators.joins import lookup_join
from kerbsight.sources.scratch import materialize

# Quantiles are accurate to one log-perplexity bin, a relative error of 0.1%.
_HISTOGRAM_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class PerplexityThresholds:
    """Accepted range per language: `low` quantile / `margin` to `high` quantile * `margin`.

    Without `margin` or `grace`, a fixed fraction of every language is dropped regardless of
    quality. With a margin, only outliers are dropped. `high` should be below the clean fraction of
    the corpus. A text may exceed a threshold by `grace` nats of total surprisal, so a few bytes
    cannot decide the outcome for a short text.
    """

    low: float = 0.25
    high: float = 0.7
    margin: float = 1.25
    grace: float = 30.0


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with a row in `labels` that has `quality` 1 and is not flagged `toxic`."""
    return filter_by_ids(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def classify_by_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    order: int = 5,
    thresholds: PerplexityThresholds = PerplexityThresholds(),
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, `bucket` and `kept` for each row.

    The model is trained on all of `trusted_docs`, and quantiles are computed over all of `docs`.
    `bucket` is the perplexity tertile within the language: `head`, `middle` or `tail`. Duplicate
    texts in a language get the same result and are counted once, so they cannot skew its quantiles.
    Null and empty languages form one separate group. Null or empty text has no perplexity or
    bucket and is rejected. If there is no trusted text, all other documents are kept.
    """

    def classify() -> DataFrame:
        model = Model.train(trusted_docs, order)
        texts = docs.select(
            "doc_id", "lang", "text", F.octet_length("text").alias("size")
        )
        scores = model.perplexities(texts).withColumns(
            {
                "stratum": F.xxhash64(
                    F.coalesce(F.col("lang").cast("string"), F.lit(""))
                ),
                "step": F.round(F.log("perplexity") * _HISTOGRAM_BINS_PER_NAT),
            }
        )
        scores = materialize(scores, "perplexities")
        probabilities = {
            "low": thresholds.low,
            "head": 1 / 3,
            "middle": 2 / 3,
            "high": thresholds.high,
        }
        quantiles = materialize(_compute_quantiles(scores, probabilities), "quantiles")
        bin_index = F.col("step")
        margin = (
            math.log(thresholds.margin) + thresholds.grace / (F.col("size") + 1)
        ) * _HISTOGRAM_BINS_PER_NAT
        bucket = F.when(bin_index <= F.col("head"), "head").when(
            bin_index <= F.col("middle"), "middle"
        )
        in_range = bin_index.between(F.col("low") - margin, F.col("high") + margin)
        return lookup_join(scores, quantiles, ["stratum"], "left").select(
            "doc_id",
            "lang",
            "perplexity",
            bucket.when(bin_index.isNotNull(), "tail").alias("bucket"),
            F.coalesce(in_range, F.lit(False)).alias("kept"),
        )

    return materialize_steps(docs.sparkSession, "verdicts", classify)


def _compute_quantiles(scores: DataFrame, probabilities: dict[str, float]) -> DataFrame:
    """Compute quantiles per stratum from a histogram of at most a few thousand bins."""
    distinct_scores = (
        scores.filter("step IS NOT NULL")
        .select("stratum", "step", "perplexity")
        .distinct()
    )
    stratum_window = Window.partitionBy("stratum")
    cdf = F.sum("count").over(stratum_window.orderBy("step")) / F.sum("count").over(
        stratum_window
    )

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("reached") >= probability, F.col("step")))

    histogram = (
        distinct_scores.groupBy("stratum", "step").count().withColumn("reached", cdf)
    )
    return histogram.groupBy("stratum").agg(
        *(quantile(q).alias(name) for name, q in probabilities.items())
    )
