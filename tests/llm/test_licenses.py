import pytest

from staycast.llm.license_notices import NOTICES, notice_rows
from staycast.llm.licenses import (
    LicenseScanConfig,
    find_licenses,
    load_standard_templates,
)
from staycast.sources.tables import create_small_df
from tests.llm.corpora import documents, replace_words, random_text, with_edge_case_rows

TEMPLATE_SCHEMA = "license string, text string"


@pytest.mark.parametrize(
    "scan",
    [
        LicenseScanConfig(),
        LicenseScanConfig(containment=0.5, step=8, collision_probability=0.99),
    ],
)
def test_lsh_bands_meet_target_collision_probability(scan):
    full_chunk_prob = (
        1 - (1 - scan.least_similarity(scan.piece_shingles) ** 2) ** scan.bands
    )
    short_chunk_probs = [
        1 - (1 - scan.least_similarity(size)) ** (2 * scan.bands)
        for size in range(1, scan.piece_shingles)
    ]
    assert min(full_chunk_prob, *short_chunk_probs) >= scan.collision_probability


def test_detects_and_distinguishes_all_standard_notices(spark):
    texts = [
        f"{random_text(i % 9, i)}\n{text}\n{random_text(i % 4, -i)}"
        for i, (_, text) in enumerate(notice_rows())
    ]
    multi_license_text = (
        f"{random_text(20_000, 1)} ALL!! RIGHTS!! RESERVED!! {NOTICES['MIT'][0]}"
    )
    docs = documents(
        spark,
        [
            *texts,
            multi_license_text,
            "All rights are reserved under the MIT",
            random_text(300, 2),
            None,
            "",
        ],
    )

    matches = find_licenses(with_edge_case_rows(docs), load_standard_templates(spark))

    expected = [(i, name, 1.0) for i, (name, _) in enumerate(notice_rows())]
    expected += [
        (len(texts), name, 1.0) for name in ("LicenseRef-All-Rights-Reserved", "MIT")
    ]
    assert sorted(matches.collect()) == expected


def test_matches_equal_brute_force_containment(spark, without_broadcasts):
    def trigrams(text: str) -> set:
        return set(zip(text.split(), text.split()[1:], text.split()[2:]))

    templates = [
        (f"L{count}", random_text(count, count)) for count in (3, 6, 20, 40, 300)
    ]
    variants = [
        replace_words(text, range(1, len(text.split()), step), step)
        for _, text in templates
        for step in (8, 14, 16, 30)
    ]
    texts = [
        f"{random_text(i, 900 + i)} {text}"
        for i, text in enumerate([*variants, *dict(templates).values()])
    ]
    containments = {
        (i, name): len(trigrams(text) & trigrams(template)) / len(trigrams(template))
        for i, text in enumerate(texts)
        for name, template in templates
    }
    edge_cases = [(None, texts[0]), ("blank", ""), ("absent", None), templates[0]]

    matches = find_licenses(
        documents(spark, texts),
        create_small_df(spark, templates + edge_cases, TEMPLATE_SCHEMA),
    ).collect()

    expected = {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.8
    }
    assert {
        (row.doc_id, row.license): row.containment for row in matches
    } == pytest.approx(expected)


def test_empty_inputs_return_no_licenses(spark):
    assert (
        find_licenses(documents(spark, []), load_standard_templates(spark)).collect()
        == []
    )
    assert (
        find_licenses(
            documents(spark, ["All rights reserved."]),
            create_small_df(spark, [], TEMPLATE_SCHEMA),
        ).collect()
        == []
    )
