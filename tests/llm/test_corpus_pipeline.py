import pytest

import corpus_pipeline
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.scratch import stage
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}
# The insults are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 120)} idiot" for doc_id in range(100, 130)
} | {130: f"{generate_text(130, 120)} 1d10t"}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} again"}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 100)} {BENCHMARK_ITEM}"}
EDGE_CASE_DOCS = {
    400: None,
    401: "",
    402: generate_text(402, 50_000),
    None: generate_text(403, 60),
}


def write_data_dir(spark, output_dir, rows):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    sources = [[None, "a", "b"][i % 3] for i in range(len(rows))]
    docs_df = create_documents_df(
        spark, texts, ids, source=sources, lang=[None] * len(rows)
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(130) if rows]
    with_conflicting_columns(docs_df, "score", "kept", "spans", "size").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    items = [(1, BENCHMARK_ITEM)] if rows else []
    create_small_dataframe(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | EDGE_CASE_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    return write_data_dir(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def results(spark, folder):
    stage_outputs = {
        "input": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))
    }
    for name, run_stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = stage(run_stage(spark, docs_df, folder))
    return stage_outputs


@pytest.mark.parametrize(
    "name, left",
    [
        (
            "toxicity",
            [
                *(
                    CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | EDGE_CASE_DOCS
                ).items(),
                (3, CLEAN_DOCS[3]),
            ],
        ),
        ("near_duplicates", (CLEAN_DOCS | CONTAMINATED_DOCS | EDGE_CASE_DOCS).items()),
        ("decontamination", (CLEAN_DOCS | EDGE_CASE_DOCS).items()),
    ],
)
def test_each_filter_drops_only_its_target_documents(results, name, left):
    assert results[name].dtypes == results["input"].dtypes
    assert_same_rows(results[name].select("doc_id", "text"), left)


def test_mixing_upsamples_words_by_50_percent_and_sharding_preserves_rows(results):
    def count_words(stage_name):
        return sum(
            len((row.text or "").split()) for row in results[stage_name].collect()
        )

    assert results["mixing"].dtypes == results["input"].dtypes
    assert count_words("mixing") == pytest.approx(
        1.5 * count_words("decontamination"), abs=1.5
    )
    assert_same_rows(results["sharding"].drop("slot", "shard"), results["mixing"])
    assert preserves_conflicting_columns(results["sharding"].collect())


def test_full_run_matches_stage_by_stage_output(spark, folder, results):
    assert_same_rows(corpus_pipeline.run(spark, folder), results["sharding"])


def test_cli_writes_shards_and_refuses_to_overwrite(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_dir = f"{tmp_path}/shards"
    corpus_pipeline.main([folder, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([folder, output_dir])
    assert_same_rows(spark.read.parquet(output_dir), corpus_pipeline.run(spark, folder))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
