import math
from collections import Counter, defaultdict

import pytest

from staycast.llm import perplexity
from staycast.llm.perplexity import (
    classify_quality,
    compute_perplexities,
    train_language_model,
)
from staycast.sources.tables import create_small_df
from tests.llm.corpora import random_text, with_edge_case_rows


def make_corpus_df(spark, rows):
    return create_small_df(
        spark,
        ((i, *row) for i, row in enumerate(rows)),
        "doc_id long, text string, lang string",
    )


def extract_ngrams(text: str, order: int) -> list[bytes]:
    padded = b"\xff" * (order - 1) + text.encode() + b"\xfe"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, counts: Counter):
        self.followers = defaultdict(dict)
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        n = Counter(counts.values())
        self.discounts = [0, 0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts = [0, *estimates] if min(estimates) > 0 else self.discounts
        self.shorter = (
            None
            if b"" in self.followers
            else ReferenceNgramModel(Counter(ngram[1:] for ngram in counts))
        )

    def probability(self, ngram: bytes) -> float:
        backoff_prob = self.shorter.probability(ngram[1:]) if self.shorter else 1 / 255
        if not (next_counts := self.followers[ngram[:-1]]):
            return backoff_prob
        count, discount_mass = next_counts.get(ngram[-1], 0), sum(
            self.discounts[min(count, 3)] for count in next_counts.values()
        )
        return (
            count - self.discounts[min(count, 3)] + discount_mass * backoff_prob
        ) / sum(next_counts.values())


@pytest.mark.parametrize("order", [1, 5])
def test_perplexities_match_reference_kneser_ney(
    spark, monkeypatch, without_broadcasts, order
):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 3000)
    train_rows = [(random_text(100, seed), "xx") for seed in range(8)] + [
        (random_text(50, 9).upper(), None),
        (None, "xx"),
        ("", "xx"),
    ]
    eval_rows = [
        (random_text(count, count), lang)
        for count in (1, 20, 30, 3000)
        for lang in ("xx", None)
    ] + [("$$$ 梦", "xx")]
    counts_by_lang = defaultdict(Counter)
    for text, lang in train_rows:
        counts_by_lang[lang].update(extract_ngrams(text, order) if text else ())
    reference_models = {
        lang: ReferenceNgramModel(counts) for lang, counts in counts_by_lang.items()
    }

    model = train_language_model(
        with_edge_case_rows(make_corpus_df(spark, train_rows)), order
    )
    results = sorted(
        compute_perplexities(
            with_edge_case_rows(make_corpus_df(spark, eval_rows)), model
        ).collect()
    )

    assert order == 1 or reference_models["xx"].discounts != [0, 0.5, 1, 1.5]
    for row, (text, lang) in zip(results, eval_rows, strict=True):
        log_probs = [
            math.log(reference_models[lang].probability(ngram))
            for ngram in extract_ngrams(text, order)
        ]
        assert (row.lang, row.perplexity) == (
            lang,
            pytest.approx(math.exp(-sum(log_probs) / len(log_probs)), rel=1e-9),
        )


def test_conditional_probabilities_sum_to_one(spark):
    model = train_language_model(
        make_corpus_df(spark, [(random_text(500, 0), "xx")]), order=3
    )
    contexts = [
        int.from_bytes(context) for context in (b"an", b"qn", b"qq", b"\xff\xff")
    ]
    ngrams = [
        (model.table.first().lang, context << 8 | symbol)
        for context in contexts
        for symbol in range(255)
    ]
    log_probs_df = model.log_probabilities(
        create_small_df(spark, ngrams, "lang string, gram long")
    )
    sums_df = (
        log_probs_df.selectExpr("gram >> 8 AS context", "exp(log_p) AS p")
        .groupBy("context")
        .sum("p")
    )
    assert dict(sums_df.collect()) == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_filters_low_quality_documents_per_language(spark):
    def make_language_rows(lang: str, transform) -> tuple[list, list]:
        clean = [transform(random_text(60, seed)) for seed in range(38)]
        noisy = [clean[0].replace(" ", "$$$ "), clean[1].replace(" ", " | ")]
        return [(text, lang) for text in clean[18:]], [
            (text, lang) for text in noisy + clean[:18]
        ]

    (xx_train, xx_eval), (yy_train, yy_eval) = make_language_rows(
        "xx", str
    ), make_language_rows("yy", lambda text: text[::2])
    docs = make_corpus_df(
        spark,
        [
            *xx_eval,
            *yy_eval,
            (None, "xx"),
            ("", "xx"),
            ("no model", "zz"),
            ("none at all", "zz"),
        ],
    )

    results = sorted(
        classify_quality(docs, make_corpus_df(spark, xx_train + yy_train)).collect()
    )

    assert [row.doc_id for row in results if not row.keep] == [0, 1, 20, 21, 40, 41]
    assert results[0].threshold == pytest.approx(
        max(row.perplexity for row in results[2:20]), rel=1e-4
    )
    assert results[0].threshold < min(row.perplexity for row in results[22:40])


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(make_corpus_df(spark, []), make_corpus_df(spark, [])).collect()
        == []
    )
