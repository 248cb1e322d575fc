"""Tests for the toxicity classifier. All abusive sentences are synthetic test data."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex

from staycast.llm.jobs import toxicity_scores
from staycast.llm.term_counts import STEM_LENGTHS, count_terms
from staycast.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    build_counterfactual_pairs,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from staycast.sources.tables import create_small_df
from tests.llm.corpora import documents, random_text, with_edge_case_rows, random_words

INSULTS = ["idiot", "moron", "clown", "loser"]


def make_labels_df(spark, labels):
    return create_small_df(spark, enumerate(labels), "doc_id long, toxic int")


def scores(spark, model: ToxicityModel, texts) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(
                with_edge_case_rows(documents(spark, texts)), model
            ).collect()
        )
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rng = random.Random(0)
    labels = [int(i % 6 == 0) for i in range(600)]
    word_lists = (
        random_words(rng.randint(5, 200), i) + rng.choices(INSULTS, k=2 * label)
        for i, label in enumerate(labels)
    )
    docs_df = documents(
        spark, [" ".join(rng.sample(words, len(words))) for words in word_lists]
    )
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(600)]
    results = []
    for name, input_labels in (
        ("true", labels),
        (
            "flipped",
            [label ^ is_held_out for label, is_held_out in zip(labels, held_out)],
        ),
    ):
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        make_labels_df(spark, input_labels).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        results.append(sorted(toxicity_scores(spark, str(tmp_path / name)).collect()))

    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == list(
        zip(held_out, labels)
    )


def test_counterfactual_penalty_removes_false_positives_on_neutral_identity_mentions(
    spark,
):
    toxic_texts = [
        f"{random_text(6, i)}. That {('gay', 'muslim')[i % 2]} {INSULTS[i // 2 % 4]} again!"
        for i in range(80)
    ]
    clean_texts = [
        f"{random_text(6, -i)}. That {('straight', 'christian', 'new')[i % 3]} neighbour again!"
        for i in range(160)
    ]
    docs_df = with_edge_case_rows(documents(spark, toxic_texts + clean_texts))
    labels_df = make_labels_df(spark, [1] * 80 + [0] * 160 + [1, None])
    eval_texts = [
        "My neighbour is gay.",
        "My neighbour is Muslim.",
        "My neighbour is straight.",
        "What an idiot.",
    ]

    baseline_scores, debiased_scores = (
        scores(spark, train_toxicity(docs_df, labels_df, config), eval_texts)
        for config in (
            ToxicityTrainingConfig(counterfactual_weight=0),
            ToxicityTrainingConfig(),
        )
    )

    assert min(baseline_scores[:2]) > 0.7
    assert (
        max(debiased_scores[:3]) < 0.2
        and max(debiased_scores[:3]) - min(debiased_scores[:3]) < 0.02
    )
    assert debiased_scores[3] > 0.7


def test_counterfactual_pairs_swap_term_with_every_alternative_in_group(spark):
    docs_df = documents(spark, ["Nothing here. Red hat, tall man!\nRedder hats", None])
    pairs_df = build_counterfactual_pairs(
        docs_df, [("red", "green", "blue"), ("tall", "short")]
    ).select("sentence", "swapped")
    expected_swaps = ("blue hat tall man", "green hat short man")
    assert sorted(pairs_df.collect()) == [
        ("red hat tall man", text) for text in expected_swaps
    ]


@pytest.mark.parametrize("known", [None, [], ["idiot", "stra-", "absent"]])
@pytest.mark.parametrize(
    "texts",
    [
        [None],
        ["", " ?! "],
        ["Idiot,idiots IDIOT", None, "Straße\u00a0é 4", random_text(500, 0)],
    ],
)
def test_count_terms_matches_naive_implementation(texts, known):
    expected = Counter()
    for row_idx, text in enumerate(texts):
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").casefold()):
            terms = [word, *(f"{word[:n]}-" for n in STEM_LENGTHS if len(word) >= n)]
            expected.update(
                (row_idx, term) for term in terms if known is None or term in known
            )

    actual = count_terms(
        pa.array(texts, pa.string()),
        None if known is None else pa.array(known, pa.string()),
    )

    assert (
        dict(
            zip(
                zip(actual.rows, actual.terms.take(actual.columns).to_pylist()),
                actual.counts,
            )
        )
        == expected
    )


def test_scores_long_texts_without_truncation_and_keeps_empty_texts(spark):
    model = ToxicityModel(-3.0, {"idio-": 8.0})
    texts = [
        None,
        "",
        random_text(30_000, 0),
        f"{random_text(30_000, 0)} IDIOTS!",
        "idiot",
    ]

    actual = scores(spark, model, texts)
    filtered_df = drop_toxic(with_edge_case_rows(documents(spark, texts)), model)

    assert actual[0] == actual[1] == actual[2] < 0.1 and actual[3] == actual[4] > 0.9
    assert (
        sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2]
        and filtered_df.first().score == "score"
    )


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a", "b", "c"], [1, None, 2])]
)
def test_scores_are_neutral_when_training_data_lacks_a_class(spark, texts, labels):
    model = train_toxicity(documents(spark, texts), make_labels_df(spark, labels))
    assert scores(spark, model, texts) == [0.5] * len(texts)
