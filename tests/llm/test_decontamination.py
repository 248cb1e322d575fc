import math
import random

import numpy as np
import pytest

from staycast.llm.decontamination import (
    LeakSearchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_similar_windows,
)
from staycast.llm.words import casefolded_words
from tests.llm.corpora import documents, replace_words, random_text, with_edge_case_rows


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_detects_exact_copies_at_any_length_and_offset(spark):
    items = [
        "qq zz",
        *(random_text(count, count) for count in (5, 14, 19, 38, 59, 130, 400)),
    ]
    leak_cases = [
        (offset, item_id)
        for offset in (0, 1, 7, 126, 127, 128, 255)
        for item_id in range(len(items))
    ]
    texts = [
        f"{random_text(offset, 1000 + offset)} {items[item_id]} {random_text(offset % 5, 1)}"
        for offset, item_id in leak_cases
    ]
    uppercase_text = (
        f"{random_text(20_000, 2000)}\n{items[4].upper().replace(' ', '!! ')}"
    )
    docs = documents(
        spark,
        [
            *texts,
            uppercase_text,
            random_text(20, 59),
            random_text(500, 3000),
            None,
            "",
            "...",
        ],
    )

    leaks = benchmark_leaks(
        with_edge_case_rows(docs),
        with_edge_case_rows(
            make_benchmark_df(spark, [*items, None, "", "?"]), "item_id"
        ),
    )

    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, (_, item_id) in enumerate([*leak_cases, (20_000, 4)])
    ]
    assert sorted(leaks.select("doc_id", "item_id", "similarity").collect()) == expected


def reference_fingerprints(
    df, id_column: str, window_size: int
) -> dict[tuple[int, int], np.ndarray]:
    features_expr = "transform(words, (w, i) -> if(length(w) > 3, xxhash64(w), xxhash64(w, get(words, i + 1))))"
    hashed_df = df.select(
        id_column, casefolded_words("text").alias("words")
    ).selectExpr(id_column, features_expr)
    bits_by_id = {
        row_id: np.array(hashes)[:, None] >> np.arange(64) & 1
        for row_id, hashes in hashed_df.collect()
    }
    return {
        (row_id, start): bits[start : start + window_size].sum(axis=0) > window_size / 2
        for row_id, bits in bits_by_id.items()
        for start in range(len(bits) - window_size + 1)
    }


def test_index_lookup_matches_brute_force_hamming_search(
    spark, without_broadcasts, plan_of
):
    config, rng = LeakSearchConfig(), random.Random(0)
    items = make_benchmark_df(spark, [random_text(30, seed) for seed in range(3)])
    texts = (
        replace_words(random_text(30, i % 3), rng.sample(range(30), i % 6), i)
        for i in range(36)
    )
    docs = documents(
        spark,
        [
            f"{random_text(7 * i, 50 + i)} {text}".strip()
            for i, text in enumerate(texts)
        ],
    )
    window_size = config.window_words(30)
    doc_fingerprints = reference_fingerprints(docs, "doc_id", window_size)
    expected = [
        (*window, *item_window)
        for item_window, item_bits in reference_fingerprints(
            items, "item_id", window_size
        ).items()
        for window, bits in doc_fingerprints.items()
        if window[1] % config.step(window_size) == 0
        and (bits != item_bits).sum() <= config.radius
    ]

    matches = find_similar_windows(
        docs, items.select("item_id", casefolded_words("text").alias("words")), config
    )

    assert len(expected) > 50
    assert sorted(
        matches.select("doc_id", "start", "item_id", "offset").collect()
    ) == sorted(expected)
    assert "Python" not in plan_of(matches)


def test_detects_most_near_duplicates(spark):
    items = [random_text(30 + seed % 30, seed) for seed in range(100)]
    docs = documents(
        spark,
        [
            f"{random_text(i, 500 + i)} {replace_words(item, [i % 30], i)}"
            for i, item in enumerate(items)
        ],
    )

    leaks = benchmark_leaks(docs, make_benchmark_df(spark, items)).collect()

    assert all(
        row.doc_id == row.item_id and 0.75 <= row.similarity < 1 for row in leaks
    )
    assert len(leaks) >= 90


def test_downweights_shingles_shared_across_items(spark):
    instruction = random_text(44, 0)
    items = make_benchmark_df(spark, [f"{instruction} answer{i}" for i in range(9)])

    leaks = benchmark_leaks(
        documents(spark, [f"{instruction} answer0"]), items
    ).collect()

    shared_weight = 40 * math.log(2)
    unique_weight = math.log(10)
    expected = {
        i: shared_weight / (shared_weight + unique_weight) if i else 1.0
        for i in range(9)
    }
    assert {row.item_id: row.similarity for row in leaks} == pytest.approx(expected)


def test_empty_inputs_return_no_leaks(spark):
    docs = with_edge_case_rows(documents(spark, [random_text(20, 0), None]))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, []))
    assert (clean_df.count(), clean_df.columns) == (2, docs.columns)
    assert (
        benchmark_leaks(
            documents(spark, []), make_benchmark_df(spark, [random_text(20, 0)])
        ).collect()
        == []
    )
