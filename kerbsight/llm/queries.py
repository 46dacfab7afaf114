"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.llm import byte_bpe, packing, top_k
from kerbsight.llm.language_id import identify_languages, learn_prototypes
from kerbsight.llm.line_dedup import remove_repeated_runs
from kerbsight.llm.near_dedup import cluster_near_duplicates
from kerbsight.llm.perplexity_filter import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from kerbsight.llm.quality_rules import apply_rules, calibrate_rules, with_text_counts
from kerbsight.llm.tasks import sanitize_text
from kerbsight.llm.token_counts import count_tokens
from kerbsight.llm.vocabularies import ID_BYTES, vocabulary_path
from kerbsight.llm.warc import Archive
from kerbsight.sources.scratch import materialize, new_folder
from kerbsight.sources.tables import read_table


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third is `held_out` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prototypes = learn_prototypes(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, prototypes).drop("text")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def round_trip_warc_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive, with duplicate payloads as revisits, and read them back."""
    archive = Archive(spark, new_folder(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.read(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum."""
    pieces = _tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack(pieces.drop("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Return `build_packing_plan` rows plus `token_ids` and `loss_tokens` for `assemble_sequences`."""
    return packing.pack(_tokenize_and_split(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def run_perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity, using a model trained on those labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return classify_by_perplexity(docs, trusted_docs)


def count_document_tokens(
    spark: SparkSession, data_dir: str, limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens."""
    docs = read_table(spark, data_dir, "documents")
    with_sizes = docs.select(
        "doc_id", F.octet_length(sanitize_text()).cast("long").alias("n_bytes"), "text"
    )
    counts = count_tokens(with_sizes, vocabulary_path("byte_bpe_50k.json")).drop("text")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate rules per language on the labels and return each document's counts and result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counts = materialize(with_text_counts(docs).drop("text"), "text-counts")
    cutoffs = calibrate_rules(counts, read_table(spark, data_dir, "labels"))
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return apply_rules(counts, cutoffs).select(
        "doc_id", *base_cols, "kept", "broken_rule"
    )


def find_top_k_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top `k` others by inner product."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter("vec_id % 50 = 0"), vectors, k)


def round_trip_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.encode_and_decode(
        docs, vocabulary_path("byte_bpe_50k.tiktoken")
    ).select(
        "doc_id",
        (F.length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the number removed."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _tokenize_and_split(docs: DataFrame) -> DataFrame:
    examples = packing.tokenize(docs, vocabulary_path("word_bpe_49k.json"), end_id=1)
    return packing.split_into_pieces(examples)
