"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared> corpus_pipeline.py <data folder> <output>

The data folder contains `documents.parquet` and `labels.parquet`. Each stage consumes the full
output of the previous one. All stages except the last return the `documents` schema and drop any
extra columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.llm.groups import filter_by_ids
from kerbsight.llm.language_id import identify_languages, learn_prototypes
from kerbsight.llm.line_dedup import remove_repeated_runs
from kerbsight.llm.near_dedup import drop_near_duplicates
from kerbsight.llm.packing import assemble_sequences
from kerbsight.llm.perplexity_filter import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from kerbsight.llm.queries import pack_tokens
from kerbsight.llm.tasks import materialize_steps
from kerbsight.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# More than four standard deviations of the cosine similarity between unrelated profiles.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    A null `lang` is filled with the prediction. Rows are scored independently, regardless of ID.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored_df = identify_languages(docs, learn_prototypes(docs))
    matched_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return matched_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_fluent_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, or a perplexity outlier for its language.

    If a row is rejected, all rows with its ID are dropped. Rows with a null ID are retained.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    trusted_df = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    rejected_df = classify_by_perplexity(docs, trusted_df).filter("NOT kept")
    return filter_by_ids(docs, rejected_df, keep=False)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that become blank.

    `n_chars` is recomputed for modified text. Rows with a null text or ID are unchanged, and
    duplicate rows have the same lines removed.
    """
    deduplicated_df = remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduplicated_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null texts and IDs never match."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null or empty text yields only the end token.

    Each chunk is returned with its `token_ids`, `sequence_id` and `offset` within the sequence.
    """
    return pack_tokens(docs.select("doc_id", "text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_fluent_texts),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, read_table(spark, sf_dir, "documents"), sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the documents that are kept, and the sequences of ids that they are packed into."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the tables `documents` and `sequences`"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    docs = read_table(spark, args.data_dir, "documents")
    cleaned_df = _apply_stages(STAGES[:-1], spark, docs, args.data_dir)
    cleaned_df.write.parquet(f"{args.output}/documents")
    packed_df = _apply_stages(STAGES[-1:], spark, cleaned_df, args.data_dir)
    assemble_sequences(packed_df).write.parquet(f"{args.output}/sequences")


def _apply_stages(
    stages: Sequence[tuple], spark: SparkSession, rows: DataFrame, sf_dir: str
) -> DataFrame:
    for name, stage in stages:
        rows = materialize_steps(spark, name, partial(stage, spark, rows, sf_dir))
    return rows


if __name__ == "__main__":
    main()
