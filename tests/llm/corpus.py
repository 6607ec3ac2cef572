"""Builders for small corpora. All test texts and addresses created with them are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
}
# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key document group node score kept removed host path digest word words lines site "
    "position contaminated one_stays held_out length draw item window _slice a.b"
).split() + ["two words"]


def words(prefix: str, num_words: int, start: int = 0) -> str:
    """Generate a text of distinct words that shares none with texts using another prefix."""
    return " ".join(f"{prefix}{i}" for i in range(start, start + num_words))


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and appending the conflicting columns."""
    schema = SCHEMAS[name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(rows), pa.string())
        )
    return table


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, list(rows)))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(corpus_dir: str | Path, name: str = "documents") -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    duplicate_row = (9010, words("again", 60), "en", "src1", 1)
    footer_rows = [
        (
            9100 + n,
            f"{words(f's{n}x', 55)}\n \tAll rights reserved\r\n\nend",
            "en",
            f"s{n}",
        )
        for n in range(10)
    ]
    body = "<p>" + "é" * 60 + "</p>"
    return {
        "documents": [
            (None, None),
            (None, words("nameless", 60), "en", "src1"),
            (9000, None, "en", "src1", 5),
            (9001, "", "de", None, 0),
            (9002, " \t\n\v\f\r ", None, "src2"),
            (9003, "12345 678 !!!", "fr", "src2"),
            (9004, "ONE Two", "en", ""),
            (9005, "one\ttwo\n", "en", "src3"),
            (9006, "É İ ẞ x y \x00 😀 <|endoftext|> a  b \n c's ▁", "fr", "src3"),
            (9007, words("long", 40_000) + " " + words("quiz", 12), "en", "src4"),
            (9008, "x" * 30_000, "en", "src4"),
            (9009, "All rights reserved", "en", "src5"),
            duplicate_row,
            duplicate_row,
            (9010, words("rival", 60), "en", "src1"),
            (9011, words("nameless", 60), "en", "src1"),
            (
                9012,
                "a b c " * 40 + "\nsame\nsame\n\n\n#*$%&|<> Short, QUESTION?",
                "en",
                "src6",
            ),
            *footer_rows,
        ],
        "pages": [
            (None, None, None),
            (None, "no scheme/net/", body),
            (9000, "", ""),
            (9001, "HTTP://WWW.Example.NET/en/A?x=/#/", body),
            (9001, "HTTP://WWW.Example.NET/en/A?x=/#/", body),
            (9002, "http://example.net", body),
            (9003, "http://notexample.com/de/\r\nWARC-Type: revisit", "x" * 99),
            (9004, "http://É.org/fr/é#://net/", "x" * 99),
            (9005, "http://" + "a." * 5000 + "net/" + "b" * 50_000, "y" * 100),
            (9006, "ftp://poker.org/fr/", "y" * 100),
            (
                9007,
                "://xxx-casino.example.org:80/fr/",
                words("page", 100_000) + "\r\n\r\n",
            ),
        ],
        "benchmark": [
            (None, words("nameless", 10)),
            (900, None),
            (901, "?!"),
            (902, "short question"),
            (1000, words("quiz", 12)),
            (1000, words("quiz", 12)),
            (903, words("quiz", 10, 2)),
        ],
    }
