"""Helpers for building small document tables. All text, including credentials, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Rows

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er is ol um".split()

# Column names that could collide with an operator's internal columns.
CONFLICTING_COLUMNS = (
    "row_key document blob_id findings kept score n_words component length content it place tail"
).split()


class TextGenerator(random.Random):
    """Generates synthetic text deterministically from a seed."""

    def __init__(self, seed: int, syllables: list[str] = _SYLLABLES):
        super().__init__(seed)
        self.syllables = syllables

    def words(self, num_words: int) -> list[str]:
        return [
            "".join(self.choices(self.syllables, k=self.randint(1, 4)))
            for _ in range(num_words)
        ]

    def prose(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.randint(0, 1)] = self.words(self.randint(0, 2))
        return " ".join(words)


def _make_edge_case_rows() -> Rows:
    generator = TextGenerator(1)
    article = generator.prose(120)
    passage = generator.prose(60)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "ONE",
        "12345 678",
        "ÉTÉ été 大雪 😀\N{NO-BREAK SPACE}x \x00 \x1c <|endoftext|> it's  \n\n b \N{EM SPACE} c ",
        article,
        article.upper(),
        article.replace(" ", "\n"),
        generator.edited(article, 1),
        f"{generator.prose(70)} {passage} 😀 password = hunter2hunter2 {generator.prose(9)}",
        f"{passage} {generator.prose(80)}\nReleased under the MIT License.",
        "spam " * 300,
        "x" * 3000 + " " + "x" * 2999 + "y",
        "line one\nline one\n\n \nline one\r\nline one",
        f"{generator.prose(180_000)} {passage} AKIA{'Q' * 16}",
    ]
    duplicate_row = (40, generator.prose(90))
    null_id_rows = [(None, article), (None, generator.prose(75)), (None, None)]
    return [
        *enumerate(texts, -3),
        duplicate_row,
        duplicate_row,
        (40, generator.prose(55)),
        *null_id_rows,
    ]


# Covers nulls, blanks, special characters, duplicates, a text over 1 MB, and null and duplicate IDs.
EDGE_CASE_ROWS = _make_edge_case_rows()


def make_documents_table(rows: Rows) -> pa.Table:
    """Build an Arrow document table from the rows, adding metadata and conflicting columns."""
    texts = [text for _, text in rows]
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                [(None, "aa", "bb")[n % 3] for n in range(len(rows))], pa.string()
            ),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], "int64"
            ),
            **{
                name: pa.array(["theirs"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_documents_table(list(rows)))


def write_corpus(output_dir: Path, rows: Rows, benchmark_rows: Rows = ()) -> str:
    """Write ``documents`` as three Parquet files and ``benchmark`` as one."""
    (output_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            make_documents_table(rows[part::3]),
            output_dir / "documents.parquet" / f"{part}.parquet",
        )
    benchmark = (
        make_documents_table(benchmark_rows)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark, output_dir / "benchmark.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> Rows:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))
