"""Jobs that run the corpus operators on full input tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from staycast.llm import (
    decontamination,
    jaccard_join,
    licenses,
    neighbours,
    perplexity,
    sentence_pieces,
    substring_dedup,
    token_shards,
    toxicity,
    warc_reader,
    warc_writer,
)
from staycast.llm.tables import with_join_hint
from staycast.llm.vocabularies import resolve_vocabulary_path
from staycast.llm.words import split_on_whitespace
from staycast.sources.tables import table_path
from staycast.sources.workspace import Workspace

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the similarity and word offset."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_leaks(docs, benchmark)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(vectors, queries, k).orderBy(
        "query_id", "rank"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster."""
    return jaccard_join.jaccard_components(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and report each document's removed word count and remaining text hash."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substring_dedup.remove_spans(
        docs, substring_dedup.repeated_spans(docs)
    )
    tokenized = deduplicated.select(
        "row.doc_id",
        "n_removed",
        split_on_whitespace(coalesce("text", lit(""))).alias("words"),
    )
    return tokenized.selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(words, ' '), 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licence notices, returning one row per document and licence."""
    return licenses.find_licenses(
        read_corpus_table(spark, data_dir, "documents"),
        licenses.load_standard_templates(spark),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by its perplexity under a model trained on the documents labelled high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return perplexity.classify_quality(
        docs, docs.join(with_join_hint(high_quality_ids), "doc_id", "left_semi")
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode every document as SentencePiece ids with a BPE dropout of 0.1, and verify the round trip."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sentence_pieces.encode_pieces(
        docs, resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir), seed=seed
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write all documents as shuffled token shards and return the index, with checksums verified against the files."""
    shard_dir = Workspace.open(spark, output_dir, "training_shards").root
    docs = read_corpus_table(spark, data_dir, "documents")
    index = token_shards.write_token_shards(
        docs, resolve_vocabulary_path(RANK_FILE, tokenizer_dir), shard_dir, seed=seed
    )
    checksums = token_shards.read_token_shards(spark, shard_dir).select(
        "slot", crc32("data").alias("found")
    )
    verified = index.join(checksums, "slot", "left").withColumn(
        "intact", expr("found <=> crc32")
    )
    return verified.withColumn("doc_ids", col("documents.doc_id")).drop(
        "found", "documents"
    )


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as ZIP-packaged WARC, then read back each record's payload size, digest and revisit target."""
    archive_dir = Workspace.open(spark, output_dir, "page_archives").root
    warc_writer.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc_reader.read_records(
        warc_reader.read_index(spark, archive_dir), with_payload=False
    )
    page_id_header = warc_writer.PAGE_ID_HEADER.lower()
    return warc_reader.resolve_revisits(records).selectExpr(
        f"if(problem IS NULL, bigint(headers['{page_id_header}']), raise_error(archive || ': ' || problem)) AS page_id",
        "payload_bytes",
        "payload_digest",
        "headers['warc-type'] AS record_type",
        f"bigint(original_headers['{page_id_header}']) AS refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
