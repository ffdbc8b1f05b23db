"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import table_path
from tests.builders import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block copy fingerprint found group ids key _key leaked n_tokens position row row_key score seed shard spans words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading, double  and trailing spaces  ",
    "line\nbreaks\r\n\r\n and\ttabs .\n",
    "It's we've they'RE 'll ''s",
    "ÉCOLE İstanbul ΟΔΟΣ Straße café, ﬁn",
    "茶器 を 買う。 \U0001f6d2\U0001f469‍\U0001f4bb \U00031350a, \U0001e4d0.",
    "no  break  　 wide\x85  \n a▁ ▁b ᠎ c\x1c \x1f",
    "nul\x00 byte ﻿ �",
    "a<|endoftext|> <|endoftext|>b <|startoftext|> <s> </s> <unk> <0x41>",
    "12345 67.89 ... !!! ,,,",
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1004, "one"),
    (1004, "the same id, another text"),
    (None, "a row without id"),
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = "ka lo mi ren tu sha vor bel in do".split(),
) -> str:
    """Generate sentences of random pseudo-words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return " ".join(sentences)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, plus columns that collide with the operators' internal names."""
    df = make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the extra column values added by :func:`create_documents_df`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all input tables as Parquet, leaving omitted ones empty. Documents may be just ``(doc_id, text)``."""
    for name, schema in SCHEMAS.items():
        columns = make_arrow_table(schema, []).column_names
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(make_arrow_table(schema, rows), table_path(str(folder), name))
    return str(folder)
