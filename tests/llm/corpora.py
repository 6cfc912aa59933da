"""Helpers for building small test corpora. All text, credentials and abusive content in these tests are synthetic."""

import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession

from loadweave.operators.staging import create_small_df
from tests.awkward_tables import write_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators also use internally.
COLLIDING_COLUMNS = """doc_key doc_key_ kept kept_lines kept_dropped label features words node key position n_lines score cohort
    point component match start sketch""".split()
EDGE_CASE_SCHEMA = (
    f"{SCHEMA}, {', '.join(f'{name} string' for name in COLLIDING_COLUMNS)}"
)

SYLLABLES = {
    "aa": "ka ti ro mu na se li po du ve ga ni bo ma".split(),
    "bb": "sch ung ber tz ach ei pf ö lich st ü keit en ver".split(),
    "cc": "ко ли ста пре но вы жи да ск ом ну ря те мы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 34 !!",
    "İstanbul ǅ ß ÀÉ Σίσυφος\N{NO-BREAK SPACE}ﬁn",
    "漢字とかな \U0001f600\U0001f600 a\x00b",
    "  two  spaces\tand a tab \r\n<s> </s> <unk> <|endoftext|> ",
    "a" * 70 + "b " + "a" * 70 + "c",
]


def words(rng: Random, n_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate random sentences, one per line."""
    lines = [
        words(rng, min(12, n_words - start), language)
        for start in range(0, n_words, 12)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def split_ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    column_names = re.findall(r"(\w+) [^ ,]+", schema)
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "float"
) -> DataFrame:
    """Create a DataFrame of (ID, vector, label) rows, plus columns that collide with the operators' internal ones."""
    colliding_columns = "digest node scope vector n_links kept score rank row chosen width is_anchor".split()
    schema = (
        f"vec_id bigint, embedding array<{element_type}>, label int, "
        + " string, ".join(colliding_columns)
        + " string"
    )
    return table(spark, ((*row, *colliding_columns) for row in rows), schema)


def in_order(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each document column, a very long text, duplicate rows and IDs, and colliding columns."""
    rng = Random(0)
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, generate_text(rng, 150_000), "aa", "web"),
        (21, generate_text(rng, 80), None, None),
    ]
    rows += [(22, generate_text(rng, 80, "bb"), "bb", "web")] * 3
    rows += [
        (doc_id, generate_text(rng, 80), "aa", "web")
        for doc_id in (None, None, 23, 23, -(2**63), 2**63 - 1)
    ]
    return [(*row, None, *COLLIDING_COLUMNS) for row in rows]


def write_corpus(
    data_dir: Path,
    document_rows: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> str:
    """Write the labels, benchmark and documents tables and return their directory."""
    write_table(data_dir, "labels", label_rows, "doc_id bigint, toxic int")
    write_table(data_dir, "benchmark", benchmark_rows, "item_id bigint, text string")
    return write_table(data_dir, "documents", document_rows, EDGE_CASE_SCHEMA)


def tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
