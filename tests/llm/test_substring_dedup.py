import random
from collections import Counter

import pytest

from staycast.llm import substring_dedup
from staycast.llm.jobs import repeated_passage_report
from staycast.llm.statements import REPEATED_PASSAGE_REPORT
from staycast.llm.substring_dedup import drop_repeated_passages, repeated_spans
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    replace_words,
    run_in_duckdb,
    random_text,
    with_edge_case_rows,
    random_words,
)


def test_repeated_passage_report_matches_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    base_text = random_text(200, 1)
    texts = [
        *(
            f"{random_text(i, i)} {random_text(34 + i % 2, 90 + i % 2)}\n{random_text(9, i + 50)}"
            for i in range(20, 24)
        ),
        *(
            replace_words(base_text, rng.sample(range(200), 3), seed)
            for seed in range(30)
        ),
        *(
            " ".join(random_words(2000, 2)[start:stop])
            for start, stop in ((0, 1500), (700, 2000), (690, 730))
        ),
        random_text(40, 3).replace(" ", "\t \n"),
        random_text(40, 3),
        random_text(40, 3).upper(),
        f"{random_text(40, 4)} {random_text(20_000, 5)} {random_text(40, 4)}",
        *("la " * 35, "li " * 36, "one two three " * 400),
        *[" ".join(word * 3000 for word in random_words(36, 6))] * 2,
        *(None, "", " ", "few words", "few words"),
    ]
    docs_df = documents(spark, texts)
    with_edge_case_rows(docs_df).write.parquet(str(tmp_path / "documents.parquet"))

    report = repeated_passage_report(spark, str(tmp_path)).toArrow()

    assert_same_rows(report, run_in_duckdb(REPEATED_PASSAGE_REPORT, documents=docs_df))


@pytest.mark.parametrize(("window", "alphabet"), [(1, 3000), (9, 2)])
def test_finds_all_repeated_spans_across_multiple_automata(
    spark, monkeypatch, without_broadcasts, window, alphabet
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_CHARS", 300)
    monkeypatch.setattr(substring_dedup, "STREAMED_CHARS_PER_TASK", 200)
    rng = random.Random(window)
    tokenized_docs = [
        [str(rng.randrange(alphabet)) for _ in range(rng.randrange(50))]
        for _ in range(20)
    ]
    ngrams = [
        (i, start, tuple(words[start : start + window]))
        for i, words in enumerate(tokenized_docs)
        for start in range(len(words) - window + 1)
    ]
    counts = Counter(ngram for *_, ngram in ngrams)
    expected = {
        (i, start + offset)
        for i, start, ngram in ngrams
        if counts[ngram] > 1
        for offset in range(window)
    }

    spans = repeated_spans(
        documents(spark, map(" ".join, tokenized_docs)), window
    ).collect()

    assert 0 < len(expected) < sum(map(len, tokenized_docs))
    assert sorted(
        (row.doc_id, pos) for row in spans for pos in range(row.start, row.stop)
    ) == sorted(expected)


def test_drop_repeated_passages_preserves_whitespace_and_other_columns(spark):
    docs_df = with_edge_case_rows(
        documents(spark, ["Hi.\n\na b c\tBye  now", "a b c", None, "", " a  b "])
    )

    deduplicated_df = drop_repeated_passages(docs_df, window_words=3)

    assert deduplicated_df.columns == docs_df.columns
    expected = [(0, "Hi.\n\nBye  now"), (2, None), (3, ""), (4, " a  b ")]
    assert sorted(deduplicated_df.collect()) == [
        (*row, *CLASHING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
