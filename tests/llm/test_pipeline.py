"""Test the effect of each pipeline stage and check that clean documents pass through intact."""

from collections import Counter
from functools import partial
from zlib import crc32

import pytest

import corpus_pipeline
from roadgauge.operators import joins
from tests.llm.corpus import edge_case_rows, read_rows, write_corpus
from tests.llm.test_packing import assert_contiguous, reference_token_ids

FOOTER = "This is the footer of all of the sites."


@pytest.fixture(scope="module", params=["broadcast", "salted"])
def outcome(request, spark, samples, tmp_path_factory):
    """Return the input and each stage's output for a corpus with a synthetic case per stage."""
    rows = read_rows(samples / "sf0.001")
    existing_texts = {row[1] for row in rows}
    prose = [
        text.replace("\n", " ")
        for _, text, lang, *_ in read_rows(samples / "sf0.1")[5000:]
        if lang == "en"
        and len(text) > 1500
        and text not in existing_texts
        and text.count(" the ") > 9
    ]
    cases = [
        (8000 + n, f"{prose[n]}\n{FOOTER}", "en", f"site {n}", 0) for n in range(10)
    ]
    cases += [
        (8010, prose[0] + " And so on.", "en"),
        (8011, prose[0], "en"),
        (8012, "1 2 3", "en"),
    ]
    edge_cases = edge_case_rows()
    input_dir = write_corpus(
        tmp_path_factory.mktemp("pipeline"),
        documents=rows + cases + edge_cases["documents"],
        benchmark=[(0, " ".join(prose[1].split()[20:35])), *edge_cases["benchmark"]],
    )
    results = []

    def spy_stage(stage, session, docs_df, data_dir):
        results.append(docs_df)
        return stage(session, docs_df, data_dir)

    with pytest.MonkeyPatch.context() as patch:
        if request.param == "salted":
            patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
            patch.setattr(joins, "ROWS_PER_SLICE", 2)
        stages = [
            (name, partial(spy_stage, stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        results.append(corpus_pipeline.run(spark, input_dir))
    return dict(zip(["input", *dict(corpus_pipeline.STAGES)], results, strict=True))


def ids(docs_df) -> Counter:
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_stages_before_packing_preserve_schema(outcome):
    *stage_dfs, _ = outcome.values()
    assert all(df.dtypes == outcome["input"].dtypes for df in stage_dfs)


def test_language_id_drops_documents_with_no_detected_language(outcome):
    dropped_ids = ids(outcome["input"]) - ids(outcome["language_id"])
    assert {8012, 9000, 9001, 9002, 9003} <= set(dropped_ids)
    assert sum(doc_id in dropped_ids for doc_id in range(8012)) <= 3


def test_line_dedup_removes_boilerplate_without_dropping_documents(outcome):
    cleaned_df = outcome["line_dedup"]
    assert ids(cleaned_df) == ids(outcome["language_id"])
    assert cleaned_df.filter(
        f"contains(text, '{FOOTER}') OR n_chars <> length(text)"
    ).isEmpty()


def test_near_dedup_keeps_one_document_per_group(outcome):
    retained_ids = ids(outcome["near_dedup"])
    assert [retained_ids[doc_id] for doc_id in range(8000, 8012)] == [1] * 10 + [0, 0]
    assert (
        outcome["near_dedup"].select("text").distinct().count() == retained_ids.total()
    )


def test_decontamination_drops_only_contaminated_documents(outcome):
    dropped_ids = ids(outcome["near_dedup"]) - ids(outcome["decontamination"])
    assert [doc_id for doc_id in dropped_ids if doc_id < 9000] == [8001]


def test_packing_includes_all_remaining_documents(outcome):
    docs = outcome["decontamination"].collect()
    placements = outcome["packing"].collect()
    tokens = reference_token_ids(row.text for row in docs)
    assert sum(row.length for row in placements) == sum(map(len, tokens))
    unsplit_docs = {
        (row.doc_id, crc32(ids)) for row, ids in zip(docs, tokens) if len(ids) <= 2048
    }
    assert unsplit_docs <= {(row.doc_id, row.ids_crc32) for row in placements}
    assert_contiguous(placements, 2048)
