"""A toxicity classifier trained with counterfactual logit pairing to reduce bias from identity terms.

Features are a text's words and their stems. Weights are non-negative, so benign words never offset abusive ones.
Training swaps the identity terms in labelled sentences and penalises any resulting change in score.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    get,
    lit,
    log,
    map_from_arrays,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from staycast.llm.arrays import SPLIT_BYTES, chunk_text_batches
from staycast.llm.identity_terms import IDENTITY_TERMS
from staycast.llm.logit_pairing import CooMatrix, fit_weights
from staycast.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    materialize,
    select_document_texts,
)
from staycast.llm.term_counts import count_terms
from staycast.llm.words import casefolded_words
from staycast.operators.keys import union_all
from staycast.sources.storage import scratch_scope

SENTENCE_END_PATTERN = r"[.!?\n]+"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and regularization settings for training.

    Training samples by hash at most ``max_examples`` documents per label and ``max_pairs`` counterfactual pairs, and
    selects the ``max_terms`` terms most associated with toxicity. These limits bound the data collected to the driver.
    ``sparsity`` is roughly the number of examples a term must explain to get a nonzero weight.
    """

    max_examples: int = 15_000
    max_pairs: int = 100_000
    max_terms: int = 1_000
    sparsity: float = 1.0
    counterfactual_weight: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose logit is ``intercept + sum(weight * log1p(count))`` over its terms."""

    intercept: float
    weights: Mapping[str, float]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``). Other labels are ignored.

    Duplicate texts count once. If either class is missing, the model scores every text 0.5.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, config.max_examples))
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(0.0, {})
        num_examples = sum(class_counts.values())
        identity_words = {word for group in config.identity_terms for word in group}
        terms = sorted(
            identity_words.union(
                _select_top_terms(
                    examples, class_counts[1] / num_examples, config.max_terms
                )
            )
        )

        features, targets = _collect_features(
            examples.selectExpr("doc_id AS key", "toxic AS tag", "text"), terms
        )
        pairs = materialize(
            build_counterfactual_pairs(examples, config.identity_terms)
            .orderBy("pair")
            .limit(config.max_pairs)
        )
        feature_deltas = _collect_feature_deltas(pairs, terms)
    l1_penalties = np.full(len(terms), config.sparsity / num_examples)
    weights, intercept = fit_weights(
        features, targets, feature_deltas, l1_penalties, config.counterfactual_weight
    )
    return ToxicityModel(
        intercept,
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each document, based solely on its full text.

    Null or empty texts score the same as a text with no known terms. Null or duplicate ids are handled by
    ``deduplicate_by_id``, and empty input returns an empty result. Scoring itself requires no shuffle.
    """
    return select_document_texts(docs).select(
        "doc_id", _toxicity_score(col("text"), model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below ``threshold``, keeping all columns."""
    return deduplicate_by_id(docs).filter(
        _toxicity_score(col("text"), model) < threshold
    )


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct ``sentence`` containing an identity term with its ``swapped`` variants and a ``pair`` id.

    Variants are generated by substituting terms according to each rotation of the ``identity_terms`` lists.
    """
    rotations = {
        word: [*group[i:], *group[:i]]
        for group in identity_terms
        for i, word in enumerate(group)
    }
    identity_words = lit(list(rotations)).cast("array<string>")
    replacements = map_from_arrays(
        identity_words, lit(list(rotations.values())).cast("array<array<string>>")
    )
    rotation_offsets = sequence(
        lit(0), lit(max(map(len, identity_terms), default=1) - 1)
    )

    def swap_term(word: Column) -> Column:
        return coalesce(
            get(replacements[word], col("turn") % size(replacements[word])), word
        )

    return (
        docs.select(explode(split("text", SENTENCE_END_PATTERN)).alias("sentence"))
        .select(casefolded_words("sentence").alias("words"))
        .filter(exists("words", lambda word: word.isin(list(rotations))))
        .withColumn("turn", explode(rotation_offsets))
        .select(
            array_join("words", " "), array_join(transform("words", swap_term), " ")
        )
        .toDF("sentence", "swapped")
        .filter("sentence != swapped")
        .distinct()
        .withColumn("pair", xxhash64("sentence", "swapped"))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    matched_labels = materialize(
        deduplicate_by_id(valid_labels, content="toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    samples = (
        matched_labels.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    examples = select_document_texts(docs).join(
        with_join_hint(union_all(samples)), "doc_id"
    )
    return examples.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))


def _toxicity_score(text: Column, model: ToxicityModel) -> Column:
    terms = pa.array(model.weights.keys(), pa.string())
    weights = np.array(list(model.weights.values()))

    def score_chunk(texts: pa.Array) -> np.ndarray:
        _, rows, columns, counts = count_terms(texts, terms)
        logits = (
            CooMatrix(len(texts), rows, columns, np.log1p(counts)).times(weights)
            + model.intercept
        )
        return np.exp(-np.logaddexp(0, -logits))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})], SPLIT_BYTES)
        return pa.array(
            np.concatenate([score_chunk(chunk["text"]) for chunk in chunks])
        )

    return score_texts(text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, SPLIT_BYTES):
        terms, rows, columns, _ = count_terms(batch["text"])
        toxic_columns = columns[batch["toxic"].to_numpy()[rows] == 1]
        toxic_counts, total_counts = (
            np.bincount(indices, minlength=len(terms))
            for indices in (toxic_columns, columns)
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "total": total_counts}
        )


def _select_top_terms(examples: DataFrame, toxic_rate: float, limit: int) -> list[str]:
    """Return the terms most significantly overrepresented in toxic documents, ranked by log-likelihood ratio."""
    counts = (
        examples.mapInArrow(
            _count_document_frequencies, "term string, toxic long, total long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter(f"toxic > greatest(1, total * {toxic_rate}D)")
    )
    class_stats = ((col("toxic"), toxic_rate), (expr("total - toxic"), 1 - toxic_rate))
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / col("total") / prior), lit(0))
        for observed, prior in class_stats
    )
    return [
        row.term
        for row in counts.orderBy(desc(log_likelihood_ratio), "term")
        .limit(limit)
        .collect()
    ]


def _collect_features(
    sample: DataFrame, terms: Sequence[str]
) -> tuple[CooMatrix, np.ndarray]:
    """Collect the ``text`` features and ``tag`` values of a bounded sample, sorted by ``key`` and ``tag``."""
    vocabulary = pa.array(terms, pa.string())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, SPLIT_BYTES):
            _, rows, columns, counts = count_terms(batch["text"], vocabulary)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (columns, counts)
            )
            yield pa.record_batch(
                [batch["key"], batch["tag"], *list_arrays],
                ["key", "tag", "columns", "counts"],
            )

    table = sample.mapInArrow(
        vectorize, "key long, tag int, columns array<int>, counts array<int>"
    ).toArrow()
    table = table.sort_by([("key", "ascending"), ("tag", "ascending")])
    columns, counts = (table[name].combine_chunks() for name in ("columns", "counts"))
    rows = pc.list_parent_indices(columns).to_numpy()
    values = np.log1p(counts.flatten().to_numpy())
    return (
        CooMatrix(table.num_rows, rows, columns.flatten().to_numpy(), values),
        table["tag"].to_numpy(),
    )


def _collect_feature_deltas(pairs: DataFrame, terms: Sequence[str]) -> CooMatrix:
    """Return, for each pair, the features of the sentence minus those of its counterfactual."""
    unpivoted = pairs.selectExpr(
        "pair AS key", "stack(2, 1, sentence, -1, swapped) AS (tag, text)"
    )
    features, signs = _collect_features(unpivoted, terms)
    return CooMatrix(
        features.count // 2,
        features.rows // 2,
        features.columns,
        features.values * signs[features.rows],
    )
