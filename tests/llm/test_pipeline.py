"""End-to-end corpus pipeline tests. The insults are synthetic test data and target no one."""

import pytest

import corpus_pipeline
from tests.builders import make_df, values
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    INSULTS,
    LABELS_SCHEMA,
    documents,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
)

N_PLAIN_DOCS = 200
QUESTION = make_prose(9000, 14)
BOILERPLATE = make_prose(9001, 70)

# These documents are appended after the plain documents, so their order determines their IDs.
PLANTED_DOCS = {
    "insult": f"{make_prose(9100, 30)} you 1d10t, you m 0 r 0 n",
    "original": make_prose(9101, 300),
    "copy": make_prose(9101, 300),
    "near_copy": replace_random_words(make_prose(9101, 300), 0, 2),
    "boilerplate_after": f"{make_prose(9102, 80)}\n{BOILERPLATE}",
    "boilerplate_before": f"{BOILERPLATE}\n{make_prose(9103, 80)}",
    "only_boilerplate": BOILERPLATE,
    "leak": f"{make_prose(9104, 40)} {QUESTION}",
}
PLANTED_DOC_IDS = {
    name: N_PLAIN_DOCS + offset for offset, name in enumerate(PLANTED_DOCS)
}


def _make_plain_text(number: int) -> str:
    return f"{make_prose(number, 40)} you {'friend' if number % 5 else INSULTS[number % len(INSULTS)]}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark, [*map(_make_plain_text, range(N_PLAIN_DOCS)), *PLANTED_DOCS.values()]
        ),
        "labels": make_df(
            spark, LABELS_SCHEMA, [(n, 1, int(n % 5 == 0)) for n in range(N_PLAIN_DOCS)]
        ),
        "benchmark": make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: row.text for row in rows} == {
        **{
            doc_id: _make_plain_text(doc_id)
            for doc_id in range(N_PLAIN_DOCS)
            if doc_id % 5
        },
        PLANTED_DOC_IDS["original"]: PLANTED_DOCS["original"],
        PLANTED_DOC_IDS["boilerplate_after"]: f"{make_prose(9102, 80)}\n",
        PLANTED_DOC_IDS["boilerplate_before"]: f"\n{make_prose(9103, 80)}",
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    assert [row.position for row in rows] == sorted(row.position for row in rows)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("suffix_array_dedup", [None, 1, 2, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("source_mixing", [None, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept_ids):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        make_prose(1, 9),
        None,
        "",
        make_prose(2, 60),
        make_prose(2, 60),
        make_prose(3, 50_000),
    ]
    docs_df = documents(spark, texts, ids=[None, 1, 2, 3, 3, 4], sources=[None] * 6)
    conflicting_df = with_conflicting_columns(
        docs_df, "score", "predicted", "component_id", "removed", "position"
    )
    result_df, empty_result_df = (
        run_stage(spark, df, folder) for df in (conflicting_df, docs_df.limit(0))
    )
    assert values(result_df, "doc_id") == kept_ids
    assert empty_result_df.collect() == []
    assert result_df.dtypes == empty_result_df.dtypes
    assert result_df.dtypes[: 5 if name == "source_mixing" else None] == docs_df.dtypes
