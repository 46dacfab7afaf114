"""Small test inputs for the text operators. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "x",
    "12 345 ... #$%",
    "It's  they'RE 's we'll\n\n  go \u00a0 on\u2003 \u3000a\x1c b\x85 c  ",
    "a<|endoftext|>b <|endoftext|>  <|startoftext|> <|endoftext",
    "Straße İstanbul ΣΟΦΟΣ J\u030c e\u0301 日本語のテキスト 🙂🙂 nul\0byte \uffff",
    "new letters \u0558's \U000323b0's",
    "a" * 3000 + " " * 700 + "xyzzy" * 400,
]

SYLLABLES = {
    "north": ["kru", "sk", "ja", "vik", "ström", "hol", "berg", "ny"],
    "south": ["la", "mi", "to", "cia", "pe", "nue", "do", "sa"],
}


def generate_text(seed: int, n_words: int, language: str = "south") -> str:
    """Generate random words of one to four syllables, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choices(" \n", [30, 1])[0] for word in words).strip()


def edge_case_rows(
    long_text_words: int = 400_000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a text longer than any slice, a duplicate and a null-ID row."""
    long_text = (generate_text(0, 4000) + "\n") * (
        long_text_words // 4000
    ) + "The very end."
    duplicate = (100, generate_text(1, 80))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (99, long_text),
        duplicate,
        duplicate,
        (None, generate_text(2, 80)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns declared in `extra_schema`."""
    return table(
        spark,
        "doc_id bigint, text string" + (extra_schema and f", {extra_schema}"),
        rows,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd.name")})


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
