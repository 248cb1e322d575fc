import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jaccard_join
from staycast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from staycast.llm.partenum import PartEnum
from staycast.llm.statements import NEAR_COPY_GROUPS
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    run_in_duckdb,
    random_text,
    with_edge_case_rows,
    random_words,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from([0.3, 0.5, 0.75, 0.9, 1.0]),
    st.integers(1, 3000),
    st.floats(0, 1),
    st.booleans(),
)
def test_sets_at_threshold_share_guaranteed_signature_count(
    threshold, overlap, balance, spread_evenly
):
    scheme = PartEnum.for_threshold(threshold)
    union_size = overlap * scheme.below // scheme.above
    # Consecutive integers map to consecutive parts, and every third integer maps to its own partition.
    elements = np.arange(1, union_size + 1, dtype=np.uint64) * np.uint64(
        3 if spread_evenly else 1
    )
    left_only_count = round(balance * (union_size - overlap))
    left = elements[: left_only_count + overlap]
    right = elements[left_only_count:]

    shared_signatures = np.intersect1d(
        *(np.concatenate(list(scheme.signatures(side))) for side in (left, right))
    )

    band = scheme.bands(min(len(left), len(right)))[0][0] % 2
    lower_bounds = [scheme.least_in_common(len(side))[band] for side in (left, right)]
    assert (shared_signatures % 2 == band).sum() >= max(lower_bounds) and min(
        lower_bounds
    ) >= 1


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    base_text = random_text(120, 1)
    passage = random_text(50, 2)
    variants = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 7)), seed % 9)
        for seed in range(90)
    ]
    padded = [
        f"{passage} {random_text(rng.randint(1, 40), 100 + seed)}" for seed in range(60)
    ]
    chain = [
        " ".join(random_words(200, 3)[start : start + 74])
        for start in range(0, 120, 10)
    ]
    at_threshold = [
        random_text(7, 4),
        random_text(8, 4),
        random_text(6, 5),
        random_text(7, 5),
        random_text(304, 6),
        random_text(404, 6),
    ]
    short_texts = [
        "a",
        "A",
        "a b",
        "b a",
        " a\tb\n",
        "É",
        "é",
        "a b",
        "x " * 9,
        "x " * 50,
        "x x x x",
    ]
    long_texts = [
        random_text(30_000, 7),
        replace_words(random_text(30_000, 7), range(0, 30_000, 50), 0),
    ]
    return [
        *variants,
        *padded,
        *chain,
        *at_threshold,
        *short_texts,
        *long_texts,
        None,
        None,
        "",
        " \n",
        *[random_text(30, 8)] * 40,
    ]


def test_components_match_all_pairs_reference(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 20)
    texts = edge_case_texts()
    docs = documents(spark, random.Random(1).sample(texts, len(texts)))
    assert_same_rows(
        jaccard_components(with_edge_case_rows(docs)).toArrow(),
        run_in_duckdb(NEAR_COPY_GROUPS, documents=docs),
    )


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    base_text = random_text(150, 1)
    pair_counts = []
    original_links = jaccard_join._links

    def spy_links(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    docs = with_edge_case_rows(
        documents(
            spark,
            [
                *(replace_words(base_text, [i % 150], i) for i in range(600)),
                None,
                random_text(150, 2),
            ],
        )
    )

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 600, 601]
    assert sum(pair_counts) < 3 * 600


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
