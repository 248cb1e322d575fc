"""End-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

import pytest

import corpus_pipeline
from staycast.llm.jobs import PIECE_MODEL
from staycast.llm.sentence_pieces import decode_pieces
from staycast.llm.vocabularies import resolve_vocabulary_path
from staycast.sources.tables import create_small_df
from tests.llm.corpora import replace_words, random_text, with_edge_case_rows


def write_corpus(spark, data_dir, texts: dict, labels: dict, benchmark_items: list):
    rows = [
        (i, text, None if i % 2 else "xx", None, text and len(text) or None)
        for i, text in texts.items()
    ]
    docs = with_edge_case_rows(
        create_small_df(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, labels.items(), "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_small_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs


def test_each_stage_removes_only_targeted_content(spark, tmp_path, workspace):
    benchmark_item = random_text(25, 1000)
    passage = random_text(60, 1001)
    clean = {i: random_text(80, i) for i in range(60)} | {
        60: None,
        61: "",
        62: random_text(20_000, 62),
    }
    toxic = {
        i: f"{random_text(40, i)} idiot {random_text(9, -i - 999)} idiot"
        for i in range(100, 120)
    }
    duplicates = {200: clean[0], 201: replace_words(clean[1], [40], 0)}
    overlapping = {i: f"own{i} {passage} text{i}" for i in (300, 301)} | {
        302: f"{random_text(80, 302)} {passage}"
    }
    overlapping[301] += f" {random_text(50, 301)}"
    contaminated = {400: f"{random_text(30, 400)} {benchmark_item}"}
    labels = dict.fromkeys(range(40), 0) | dict.fromkeys(range(100, 112), 1)
    docs = write_corpus(
        spark,
        tmp_path,
        clean | toxic | duplicates | overlapping | contaminated,
        labels,
        [benchmark_item],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), workspace.root)

    remaining_ids = set(clean | toxic | duplicates | overlapping | contaminated)
    for (stage_name, _), removed in zip(
        corpus_pipeline.STAGES, (toxic, duplicates, (), contaminated)
    ):
        stage_df, remaining_ids = workspace.read_table(stage_name), remaining_ids - set(
            removed
        )
        assert stage_df.dtypes == docs.dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
    assert stage_df.filter("NOT n_chars <=> length(text)").isEmpty()
    trimmed = {
        300: "own300 text300",
        301: f"own301 text301 {random_text(50, 301)}",
        302: f"{random_text(80, 302)} ",
    }
    assert (
        dict(
            decode_pieces(encoded_df, resolve_vocabulary_path(PIECE_MODEL))
            .select("doc_id", "text")
            .collect()
        )
        == clean | trimmed
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
