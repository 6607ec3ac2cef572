"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor only recomputes part of one stage.
The first four stages preserve their input columns. See each stage's operator for how it handles
nulls, duplicate rows, long texts and empty tables.

Stages that run Python workers lower the session's Arrow batch size unless it is already set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from roadgauge.llm.boilerplate import remove_boilerplate
from roadgauge.llm.contamination import drop_contaminated
from roadgauge.llm.jobs import (
    LANGUAGE_HELD_OUT,
    TRAINING_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from roadgauge.llm.languages import drop_unidentified, fit_language_identifier
from roadgauge.llm.near_duplicates import drop_near_duplicates
from roadgauge.llm.packing import SEQUENCE_TOKENS, Packing
from roadgauge.llm.tokens import tokenize_into_pieces
from roadgauge.sources import scratch

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the 64 MB default Arrow batch size, as each task holds several copies off-heap."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no dominant known language."""
    _use_small_batches(spark)
    identifier = fit_language_identifier(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return drop_unidentified(docs, identifier)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``.

    No document is dropped or emptied. A document made up entirely of shared lines is treated as a
    mirrored page and left intact for the next stage to deduplicate.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("long"))
    cleaned_df = remove_boilerplate(docs, spare_mirrors=True)
    return cleaned_df.select(document.alias("document")).select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    _use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece's position in a training sequence."""
    _use_small_batches(spark)
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS
    )
    return Packing(pieces_df).placements()


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{scratch.create_scratch_folder(spark, name)}/rows"
        with scratch.short_lived_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
