import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbsight.llm.vocabularies import vocabulary_path
from kerbsight.sources.scratch import materialize
from tests.builders import table, write_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpus import edge_case_rows, generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 150).replace("\n", " ")
    for doc_id in range(1000, 1030)
}
PASSAGE = generate_text(7, 60).replace("\n", " ")

# Synthetic test cases, at least one per stage.
INJECTED_TEXTS = {
    2000: "12 + 34 = 46",
    2001: "Совсем другой язык и другие буквы",
    2002: generate_text(8, 100).replace(" ", "$$$ "),
    2003: f"{PASSAGE}\n{generate_text(9, 80)}",
    2004: f"{generate_text(10, 80)}\n{PASSAGE}",
    2005: CLEAN_TEXTS[1000],
    2006: CLEAN_TEXTS[1001] + " lami",
}


def as_documents(rows) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            "south" if doc_id in CLEAN_TEXTS else None,
            None,
            text and len(text) or 0,
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    write_parquet(
        directory / "documents.parquet",
        SCHEMA,
        as_documents((CLEAN_TEXTS | INJECTED_TEXTS).items()),
    )
    labels = [(doc_id, 1, None) for doc_id in range(1000, 1020)] + [
        (2002, 0, 0),
        (2003, None, None),
    ]
    write_parquet(
        directory / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    return str(directory)


def run_all_stages(spark, docs, data_dir) -> dict:
    """Run all stages concurrently on the same input and return their outputs by stage name."""

    def run_stage(stage):
        return stage[0], materialize(stage[1](spark, docs, data_dir), "stage")

    with ThreadPoolExecutor(5) as pool:
        return dict(pool.map(run_stage, corpus_pipeline.STAGES))


def test_each_stage_filters_expected_documents_from_previous_output(
    spark, data_dir, monkeypatch
):
    inputs = []

    def record_input(stage):
        return lambda spark, docs, directory: inputs.append(docs) or stage(
            spark, docs, directory
        )

    stages = [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, data_dir)

    ids = [{row.doc_id for row in df.collect()} for df in (*inputs, packed)]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        {2000, 2001},
        {2002},
        {2005},
        {2006},
        set(),
    ]
    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    texts = CLEAN_TEXTS | {2003: INJECTED_TEXTS[2003], 2004: generate_text(10, 80)}
    assert_same_rows(
        inputs[-1],
        [(doc_id, text, "south", None, len(text)) for doc_id, text in texts.items()],
    )


def test_cli_writes_sequences_matching_packing_plan(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([data_dir, str(tmp_path)])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").filter(
        "length(token_ids) = 4 * 2048"
    )
    plan_columns = ("doc_id", "start", "length", "sequence_id", "offset")
    written = sequences.selectExpr("sequence_id", "inline(segments)").select(
        *plan_columns
    )
    assert_same_rows(
        written, corpus_pipeline.run(spark, data_dir).select(*plan_columns)
    )


def test_packing_stage_returns_all_token_ids(spark, data_dir):
    rows = [(1, generate_text(1, 3000)), (2, generate_text(2, 40)), (3, None)]
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {
            start: ids[start : start + 2048].tobytes()
            for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, piece.hex(), zlib.crc32(piece))
            for start, piece in pieces.items()
        ]
    _, last_stage = corpus_pipeline.STAGES[-1]
    packed = last_stage(spark, table(spark, SCHEMA, as_documents(rows)), data_dir)
    actual = packed.selectExpr(
        "doc_id", "start", "lower(hex(token_ids)) AS ids", "ids_crc32"
    )
    assert_same_rows(actual, expected)


def test_all_stages_handle_edge_case_rows(spark, data_dir):
    rows = [
        (doc_id, text.replace("\n", " ") if doc_id == 99 else text)
        for doc_id, text in edge_case_rows(200_000)
    ]
    docs = table(spark, SCHEMA, as_documents([*rows, *CLEAN_TEXTS.items()]))
    results = run_all_stages(
        spark,
        with_conflicting_columns(docs, "score", "kept", "word", "removed_lines"),
        data_dir,
    )
    ids_by_stage = {
        name: [row.doc_id for row in df.select("doc_id").collect()]
        for name, df in results.items()
    }
    assert all({*CLEAN_TEXTS, 99, 100, None} <= {*ids} for ids in ids_by_stage.values())
    assert [0 in ids for ids in ids_by_stage.values()] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert [ids.count(100) for ids in ids_by_stage.values()] == [2, 2, 2, 1, 2]
    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])


def test_all_stages_handle_empty_input(spark, data_dir):
    assert all(
        df.isEmpty()
        for df in run_all_stages(spark, table(spark, SCHEMA, []), data_dir).values()
    )
