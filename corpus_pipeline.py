"""Five-stage pipeline from raw documents to training token ids. Each stage consumes the previous stage's full output.

A stage takes the Spark session, the input documents and the directory of the other tables. All but the last preserve
the input columns. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by id. Null and empty texts
pass every filter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staycast.llm import (
    decontamination,
    jaccard_join,
    sentence_pieces,
    substring_dedup,
    toxicity,
)
from staycast.llm.jobs import PIECE_MODEL, TOXICITY_THRESHOLD, read_corpus_table
from staycast.llm.vocabularies import resolve_vocabulary_path
from staycast.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop the documents it flags as toxic."""
    model = toxicity.train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, drop documents that become empty, and update ``n_chars``."""
    deduped_df = substring_dedup.drop_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids with merge dropout, and verify that they decode to its text."""
    return sentence_pieces.encode_pieces(docs, resolve_vocabulary_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet under the stage name."""
    workspace = Workspace.open(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write_table(name, stage(spark, docs, sf_dir))
    return docs
