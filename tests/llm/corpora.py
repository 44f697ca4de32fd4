"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba ke li mo nu ra se ti vo wu an el ir os um dra fle gri plo stu".split()


def generate_prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words. Different seeds produce texts with no passages in common."""
    rng, sentences = Random(seed), []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= sentence_length
    return "".join(sentences).strip()


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! ...",
    "naïve İstanbul ẞ K 漢字かな 😀👍🏽 é   　 \x00\x1c\x85 end",
    "a" * 30_000,
    "ab " * 10_000,
    generate_prose(900, 60_000),
]


def documents(texts: list | dict, **columns: list) -> DataFrame:
    """Build a documents DataFrame. IDs start at 0 unless ``texts`` is keyed by ID; ``columns`` override defaults."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    defaults = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": ["xx"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts.values()],
    }
    return SparkSession.active().createDataFrame(
        pa.table(defaults | columns, DOCUMENTS)
    )


def benchmark(texts: list) -> DataFrame:
    return documents(texts).selectExpr("doc_id AS item_id", "text")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Append a column with the literal value 'extra' for each name."""
    return df.select("*", *(lit("extra").alias(name) for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return dict(sorted(rows_by_id.items()))


def collect_doc_ids(df: DataFrame) -> list[int | None]:
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def write_data_folder(path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def run_duckdb_query(docs: DataFrame, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(query).to_arrow_table()
