"""Jobs that run corpus operators on the ``documents``, ``pages`` and ``benchmark`` Parquet data."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from roadgauge.llm.boilerplate import remove_boilerplate
from roadgauge.llm.contamination import find_contamination
from roadgauge.llm.documents import held_out
from roadgauge.llm.languages import fit_language_identifier, identify_languages
from roadgauge.llm.lattice import Vocabulary
from roadgauge.llm.likelihood import fit_language_model, score_documents
from roadgauge.llm.near_duplicates import find_near_duplicates
from roadgauge.llm.packing import SEQUENCE_TOKENS, Packing
from roadgauge.llm.pseudonyms import pseudonymise
from roadgauge.llm.quality import evaluate_quality
from roadgauge.llm.tokens import tokenize_into_pieces
from roadgauge.llm.url_filter import evaluate_urls
from roadgauge.llm.warc_reader import read_warc
from roadgauge.llm.warc_writer import write_warc
from roadgauge.sources import scratch
from roadgauge.sources.tables import literal_table

TRAINING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
# Predicates for each model's evaluation set, which is excluded from training.
SCORING_HELD_OUT = held_out(folds=10, fold=0)
LANGUAGE_HELD_OUT = held_out(folds=4, fold=2)
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Hostname keywords that indicate gambling, pharmaceutical and adult spam.
SPAM_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
# Spark config holding the pseudonymisation key. "secret" in the name makes Spark redact it in logs.
PSEUDONYM_KEY_SETTING = "spark.roadgauge.pseudonyms.secret"

_log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against ``TOKENIZER_DIR``; return absolute paths unchanged."""
    if os.path.isabs(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 75% or more, and mark one to keep."""
    groups = find_near_duplicates(read_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def lattice_scores(
    spark: SparkSession, data_dir: str, vocabulary: str = SCORING_VOCABULARY
) -> DataFrame:
    """Score every document with a subword language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir)
    subword_vocab = Vocabulary.from_sentencepiece(resolve_tokenizer_path(vocabulary))
    model = fit_language_model(docs.filter(f"NOT {SCORING_HELD_OUT}"), subword_vocab)
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{SCORING_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources from every document."""
    return remove_boilerplate(read_table(spark, data_dir)).selectExpr(
        "document.doc_id",
        "text",
        "bigint(size(removed)) AS n_removed_lines",
        "bigint(coalesce(length(document.text) - length(text), 0)) AS n_removed_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word benchmark passages."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule or by spam keywords in its host."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    spam_words = literal_table(spark, zip(SPAM_HOST_WORDS), "word string")
    return evaluate_urls(read_table(spark, data_dir, "pages"), rules, spam_words)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with format-preserving pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymised = pseudonymise(
        read_table(spark, data_dir), (key or "public trial key").encode()
    )
    return pseudonymised.selectExpr(
        "doc_id",
        "text",
        "bigint(size(spans)) AS n_replaced",
        "array_join(sort_array(array_distinct(spans.kind)), ',') AS kinds",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    folder = scratch.resolve_output_folder(spark, output_dir)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    is_revisit_sql = "headers['warc-type'] = 'revisit'"
    declared_digest_sql = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return read_warc(spark, folder).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"if({is_revisit_sql}, bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        f"if({is_revisit_sql}, {declared_digest_sql}, sha2(payload, 256)) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Tokenize all documents and pack their pieces into sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer), SEQUENCE_TOKENS
    )
    return Packing(pieces).placements()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the labelled documents."""
    docs = read_table(spark, data_dir)
    identifier = fit_language_identifier(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return identify_languages(docs, identifier).selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep based on the quality rules and their source's failure rate."""
    return evaluate_quality(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_blocked",
    )
