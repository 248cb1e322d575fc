"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Each sliding window of words has an *anchor* (a minimizer): its word n-gram with the smallest hash. Identical windows
have the same anchor and adjacent windows usually share one, so a table with about one anchor per dozen words both
identifies candidate duplicate segments and routes each document to the relevant Aho-Corasick automata. This keeps the
work linear in corpus size, whereas scanning every document against every shard would be quadratic.
"""

import hashlib
import math
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lag,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from staycast.llm.arrays import hash_ngrams, chunk_text_batches, hash_words
from staycast.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    collect_per_document,
    materialize,
    stored_result,
    select_document_texts,
    tile,
)
from staycast.llm.words import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    split_on_whitespace,
)
from staycast.operators.keys import lookup, union_all

CHUNK_BYTES = 4_000_000
MAX_PASSAGE_WINDOWS = 512
AUTOMATON_CHARS = 1_000_000
STREAMED_CHARS_PER_TASK = 8_000_000

# Counting windows is by far the largest shuffle. Splitting it into passes reduces peak shuffle disk usage.
COUNTING_PASSES = 3

_LONG_WORD_PATTERN = re.compile(r" [^ ]{65,}")


@stored_result
def repeated_spans(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Return the word spans covered by repeated windows as ``doc_id`` and zero-based ``start`` and ``stop``.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window_words`` consecutive
    words of one document. It is repeated if the same words occur at any other position, including in the same document.
    Spans within a document are never overlapping or adjacent. Null texts and texts shorter than a window have no spans.
    Texts are not truncated, null or duplicate ids are handled by ``deduplicate_by_id``, and empty input returns an
    empty result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = select_document_texts(docs)
    anchors = materialize(
        texts.select("doc_id", inline(_select_anchors(col("text"), window_words)))
    )
    passages = _find_repeated_passages(texts, anchors, window_words)
    return _merge_ranges(_find_occurrences(texts, anchors, passages), "doc_id")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's original ``row`` as a struct, its ``text`` with ``spans`` removed, and ``n_removed``.

    Each word is removed along with its trailing whitespace. Texts without spans, including null texts, are unchanged.
    """
    unique_docs = deduplicate_by_id(docs).select(
        "doc_id", "text", struct("*").alias("row")
    )
    tokens = regexp_extract_all(
        "text", lit(f"{NON_WHITESPACE_PATTERN}+{WHITESPACE_PATTERN}*"), 0
    )
    retained_sql = """zip_with(array_prepend(spans.stop, 0), array_append(spans.start, size(tokens)),
                       (start, stop) -> array_join(slice(tokens, start + 1, stop - start), ''))"""
    return (
        unique_docs.join(
            collect_per_document(spans.select("doc_id", "start", "stop"), "spans"),
            "doc_id",
            "left",
        )
        .withColumn("tokens", when(col("spans").isNotNull(), tokens))
        .selectExpr(
            "row",
            f"if(spans IS NULL, text, array_join({retained_sql}, '')) AS text",
            "coalesce(aggregate(spans, 0L, (total, span) -> total + span.stop - span.start), 0L) AS n_removed",
        )
    )


def drop_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove ``repeated_spans`` from each document, keeping all columns. Drop documents that lose every word."""
    trimmed = remove_spans(docs, repeated_spans(docs, window_words))
    should_keep = (col("n_removed") == 0) | (
        col("n_removed") < size(split_on_whitespace("row.text"))
    )
    return (
        trimmed.filter(should_keep)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _anchor_length(window_words: int) -> int:
    return math.ceil(window_words / 3)


def _select_anchors(text: Column, window_words: int) -> Column:
    """Return the anchors of all windows in a text, in order, each with the position of its first word."""
    ngram_size = _anchor_length(window_words)
    ngrams_per_window = window_words - ngram_size + 1

    def find_chunk_anchors(texts: pa.Array) -> pa.Array:
        word_hashes, offsets = hash_words(texts)
        ngram_hashes = hash_ngrams(word_hashes, ngram_size)
        minima = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        text_ends = np.repeat(offsets[1:], np.diff(offsets))[: len(minima)]
        anchor_indices = (
            minima[np.arange(len(minima)) + window_words <= text_ends] & 0xFFFFFFFF
        ).astype(np.int64)
        anchor_indices = anchor_indices[np.diff(anchor_indices, prepend=-1) > 0]
        list_offsets = np.searchsorted(anchor_indices, offsets)
        positions = (
            anchor_indices - np.repeat(offsets[:-1], np.diff(list_offsets))
        ).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [ngram_hashes[anchor_indices].view(np.int64), positions],
            ["anchor", "position"],
        )
        return pa.ListArray.from_arrays(list_offsets, entries)

    @arrow_udf("array<struct<anchor: long, position: int>>")
    def find_anchors(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.concat_arrays([find_chunk_anchors(chunk["text"]) for chunk in chunks])

    return find_anchors(text)


@stored_result
def _find_repeated_passages(
    texts: DataFrame, anchors: DataFrame, window_words: int
) -> DataFrame:
    """Return repeated passages, each with its first anchor, that together contain every repeated window once.

    Candidate windows around repeated anchors are verified with a 128-bit hash of their text. A window extends the
    previous window's passage if the two always co-occur, so a passage occurs in full wherever any of its windows does.
    """
    repeated_anchors = (
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    lookback = window_words - _anchor_length(window_words)
    candidate_ranges = lookup(
        anchors, repeated_anchors, ["anchor"], "left_semi"
    ).selectExpr(
        "doc_id",
        f"greatest(position - {lookback}, 0) AS start",
        f"position + {window_words} AS stop",
    )
    excerpt_counts = (
        _extract_excerpts(texts, _merge_ranges(candidate_ranges, "doc_id"))
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    segments = materialize(
        excerpt_counts.withColumn("stretch", monotonically_increasing_id())
    )
    segments = segments.select("stretch", "copies", split("text", " ").alias("words"))

    windows = union_all(
        materialize(_find_repeated_windows(segments, window_words, part))
        for part in range(COUNTING_PASSES)
    )
    window_spec = Window.partitionBy("stretch").orderBy("start")
    extends_previous = (
        col("has_one_way_in")
        & (lag("start").over(window_spec) == col("start") - 1)
        & (lag("occurrences").over(window_spec) == col("occurrences"))
        & (col("start") % MAX_PASSAGE_WINDOWS != 0)
    )
    ranges = (
        windows.withColumn(
            "opening", when(~coalesce(extends_previous, lit(False)), col("start"))
        )
        .select(
            "stretch",
            F.max("opening").over(window_spec).alias("start"),
            col("start").alias("last"),
        )
        .groupBy("stretch", "start")
        .agg((F.max("last") + window_words).alias("stop"))
    )
    passages = ranges.join(segments.hint("merge"), "stretch")
    passages = passages.selectExpr(
        "array_join(slice(words, start + 1, stop - start), ' ') AS passage"
    )
    first_anchor = _select_anchors(
        substring_index("passage", " ", window_words), window_words
    )
    return passages.select("passage", inline(first_anchor))


def _find_repeated_windows(
    segments: DataFrame, window_words: int, part: int
) -> DataFrame:
    """Return one occurrence of each repeated window whose first and last words hash to bucket ``part``."""
    bucket_hash_sql = (
        f"xxhash64(get(words, start), get(words, start + {window_words - 1}))"
    )
    return (
        segments.withColumn(
            "start",
            explode(expr(f"sequence(0, greatest(size(words) - {window_words}, 0))")),
        )
        .filter(f"pmod({bucket_hash_sql}, {COUNTING_PASSES}) = {part}")
        .withColumn(
            "window", array_join(F.slice("words", col("start") + 1, window_words), " ")
        )
        .withColumn("before", xxhash64(get("words", col("start") - 1)))
        .groupBy(xxhash64("window"), xxhash64(lit(1), "window"))
        .agg(
            F.sum("copies").alias("occurrences"),
            F.min("stretch").alias("stretch"),
            min_by("start", "stretch").alias("start"),
            (F.min("before") == F.max("before")).alias("has_one_way_in"),
        )
        .filter("occurrences > 1")
        .select("stretch", "start", "occurrences", "has_one_way_in")
    )


def _find_occurrences(
    texts: DataFrame, anchors: DataFrame, passages: DataFrame
) -> DataFrame:
    """Find every occurrence of every passage. Each shard's automaton scans all text near its passages' anchors."""
    total_chars, passage_count = passages.agg(
        coalesce(F.sum(length("passage")), lit(1)), count("*")
    ).first()
    shard = pmod("anchor", lit(math.ceil(1.5 * total_chars / AUTOMATON_CHARS))).alias(
        "shard"
    )
    extents = passages.groupBy("anchor").agg(
        F.max("position").alias("before"),
        F.max(size(split("passage", " ")) - col("position")).alias("after"),
    )
    search_ranges = anchors.join(
        with_join_hint(materialize(extents), passage_count), "anchor"
    ).select(
        "doc_id",
        shard,
        expr("greatest(position - before, 0) AS start"),
        expr("position + after AS stop"),
    )
    excerpts = materialize(
        _extract_excerpts(texts, _merge_ranges(search_ranges, "doc_id", "shard"))
    )
    tiled_passages, tiled_excerpts = tile(
        passages.select(shard, "passage"),
        excerpts,
        "shard",
        length("passage") / AUTOMATON_CHARS,
        length("text") / STREAMED_CHARS_PER_TASK,
    )
    tiles = tiled_passages.groupBy("tile").cogroup(tiled_excerpts.groupBy("tile"))
    return tiles.applyInArrow(_match_passages, "doc_id long, start int, stop int")


def _match_passages(passages: pa.Table, excerpts: pa.Table) -> pa.Table:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in passages["passage"].to_pylist():
        automaton.add_word(_to_search_string(passage), passage.count(" ") + 1)
    automaton.make_automaton()

    matches = array("q")
    for excerpt in (
        excerpts.select(["doc_id", "start", "text"]).to_pylist()
        if len(automaton)
        else ()
    ):
        text = _to_search_string(excerpt["text"])
        stop = excerpt["start"]
        char_offset = 1
        for end_index, word_count in automaton.iter(text):
            stop = stop + text.count(" ", char_offset, end_index + 1)
            char_offset = end_index + 1
            matches.extend((excerpt["doc_id"], stop - word_count, stop))
    doc_ids, starts, stops = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _to_search_string(text: str) -> str:
    """Pad with spaces so that only whole words match, and hash very long words to keep the trie shallow."""
    return _LONG_WORD_PATTERN.sub(
        lambda match: " #" + hashlib.sha256(match[0].encode()).hexdigest(), f" {text} "
    )


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges per key. Each group must lie within one document."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opening",
            when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start")),
        )
        .select(*keys, F.max("opening").over(window_spec).alias("start"), "stop")
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )


def _extract_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the words of each range, joined by single spaces."""
    return (
        texts.join(collect_per_document(ranges, "ranges"), "doc_id")
        .select("doc_id", "ranges", split_on_whitespace("text").alias("words"))
        .select("doc_id", "words", inline("ranges"))
        .selectExpr(
            *ranges.columns,
            "array_join(slice(words, start + 1, stop - start), ' ') AS text",
        )
    )
