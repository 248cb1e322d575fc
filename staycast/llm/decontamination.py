"""Benchmark contamination detection with SimHash, using only built-in Spark functions.

Documents are scanned with sliding windows of roughly the item length. A window's fingerprint is the bitwise majority of
its word hashes, so small edits flip few bits. Fingerprints are split into blocks. If two fingerprints are within the
Hamming radius, at least one block differs by no more than its share of the radius (multi-index hashing, Norouzi et al.,
2012). The index enumerates all such variants of the item blocks, so an equi-join finds every match within the radius.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from staycast.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    materialize,
    stored_result,
    select_document_texts,
)
from staycast.llm.words import (
    casefolded_words,
    index_range,
    sliding_windows,
    hash_shingles,
)
from staycast.operators.keys import lookup

BLOCKS, BLOCK_BITS = 4, 16

# SimHash votes are packed into eight longs of eight one-byte counters each, which caps segment and window lengths.
LANES, EVERY_BYTE = 8, 0x0101010101010101
MAX_SEGMENT_WORDS, MAX_WINDOW_WORDS = 255, 112
TILES_PER_CHUNK = 10
SHORT_WORD_CHARS = 3

# Each index row holds two numbers, so this limit keeps the broadcast below 400 MB.
MAX_BROADCAST_INDEX_ROWS = 5_000_000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity settings for matching passages to benchmark items.

    Windows are at least one step shorter than the item, so any copy of the item fully contains a window.
    A higher ``steps_per_window`` is slower but brings windows closer to the item length; at 57 or more the step is one
    word. Items longer than ``MAX_WINDOW_WORDS`` words are matched using all their windows of that length.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    radius: int = 9
    steps_per_window: int = 3

    def __post_init__(self):
        counts_are_positive = min(self.shingle_words, self.steps_per_window) > 0
        if not (
            counts_are_positive and 0 < self.threshold <= 1 and 0 <= self.radius < 16
        ):
            raise ValueError(f"Unusable settings: {self}")

    def step(self, window_words: int) -> int:
        return 1 << (max(window_words // self.steps_per_window, 1).bit_length() - 1)

    def window_words(self, item_words: int) -> int:
        sizes = range(1, MAX_WINDOW_WORDS + 1)
        valid_sizes = (
            size
            for size in sizes
            if size % self.step(size) == 0 and size + self.step(size) <= item_words
        )
        return max(valid_sizes, default=1)

    def block_errors(self, block: int) -> list[int]:
        """Return the XOR masks allowed for a block. If every block differs by more bits, the radius is exceeded."""
        max_flips = (self.radius - block) // BLOCKS
        flips = (
            bits
            for count in range(max_flips + 1)
            for bits in combinations(range(BLOCK_BITS), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]


@stored_result
def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find ``benchmark`` items (``item_id``, ``text``) in documents, returning one row per ``doc_id`` and ``item_id``.

    Case and punctuation are ignored. ``similarity`` is the weighted fraction of the item's shingles found in the best
    passage, which begins near word offset ``start`` (ties go to the earliest). Shingles are IDF-weighted across items,
    so shared instructions contribute little. Verbatim copies are always found; edited copies are found if a window
    stays within the Hamming radius. Texts that are null or have no words never match, nor do items consisting of one
    word of up to three letters. Texts are not truncated, null and duplicate ids are handled by ``deduplicate_by_id``,
    and an empty input returns no rows.
    """
    texts = select_document_texts(docs)
    items = deduplicate_by_id(benchmark.select("item_id", "text"), "item_id")
    items = materialize(
        items.select("item_id", casefolded_words("text").alias("words"))
    )
    items = items.filter(
        f"size(words) > 1 OR length(get(words, 0)) > {SHORT_WORD_CHARS}"
    )

    matches = find_similar_windows(texts, items, search)
    candidates = materialize(
        matches.selectExpr(
            "doc_id", "item_id", "item_words", "start - offset AS start"
        ).distinct()
    )
    candidate_docs = texts.join(
        with_join_hint(candidates.select("doc_id"), candidates.count()),
        "doc_id",
        "left_semi",
    )
    margin = ceil(col("item_words") / 4).cast("int")
    passage_start = greatest(col("start") - margin, lit(0))
    missing_shingles = array_except(
        "shingles", hash_shingles("passage", search.shingle_words, col("item_words"))
    )
    missing_weight = aggregate(
        missing_shingles,
        lit(0.0),
        lambda acc, shingle: acc + element_at("weights", shingle),
    )
    return (
        candidates.join(
            candidate_docs.select(
                "doc_id", casefolded_words("text").alias("words")
            ).hint("merge"),
            "doc_id",
        )
        .withColumn(
            "passage",
            F.slice("words", passage_start + 1, col("item_words") + 2 * margin),
        )
        .join(_idf_weighted_shingles(items, search.shingle_words), "item_id")
        .select(
            "doc_id",
            "item_id",
            (missing_weight / col("total_weight")).alias("missing"),
            "start",
        )
        .groupBy("doc_id", "item_id")
        .agg(F.min(struct("missing", "start")).alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "1 - best.missing AS similarity",
            "greatest(best.start, 0) AS start",
        )
        .filter(F.round("similarity", 12) >= search.threshold)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``benchmark_leaks``, preserving all columns."""
    leaks = benchmark_leaks(docs, benchmark, search).select("doc_id")
    return deduplicate_by_id(docs).join(
        with_join_hint(leaks, leaks.count()), "doc_id", "left_anti"
    )


def find_similar_windows(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return all pairs of document window (at ``start``) and item window (at ``offset``) within the Hamming radius."""
    size_by_length = lit(
        [search.window_words(length) for length in range(1, 2 * MAX_WINDOW_WORDS)]
    )
    window_size = element_at(
        size_by_length, least(F.size("words"), F.size(size_by_length))
    )
    items = items.select(
        "item_id",
        F.size("words").alias("item_words"),
        window_size.alias("own_size"),
        "words",
    )
    sizes = sorted(
        size for (size,) in items.select("own_size").distinct().collect()
    ) or [MAX_WINDOW_WORDS]
    item_windows = materialize(
        fingerprint_windows(items, dict.fromkeys(sizes, 1))
        .filter("size = own_size")
        .selectExpr(
            "item_id",
            "item_words",
            "size",
            "start AS offset",
            "fingerprint AS item_fingerprint",
        )
    )

    error_masks = _int_array(
        [
            block << BLOCK_BITS | bits
            for block in range(BLOCKS)
            for bits in search.block_errors(block)
        ]
    )
    variants = (
        item_windows.select("size", "item_fingerprint")
        .distinct()
        .withColumn("error", explode(error_masks))
    )
    join_key = _block_join_keys("item_fingerprint")[
        shiftright("error", BLOCK_BITS)
    ].bitwiseXOR(col("error") % 2**BLOCK_BITS)
    index = materialize(variants.select(join_key.alias("key"), "item_fingerprint"))
    index = index.hint(
        "broadcast" if index.count() <= MAX_BROADCAST_INDEX_ROWS else "merge"
    )

    doc_words = texts.select("doc_id", casefolded_words("text").alias("words"))
    return (
        fingerprint_windows(doc_words, {size: search.step(size) for size in sizes})
        .withColumn("key", explode(_block_join_keys("fingerprint")))
        .join(index, "key")
        .filter(f"bit_count(fingerprint ^ item_fingerprint) <= {search.radius}")
        .select("doc_id", "start", "size", "item_fingerprint")
        .distinct()
        .join(item_windows, ["size", "item_fingerprint"])
        .drop("item_fingerprint")
    )


def fingerprint_windows(rows: DataFrame, step_by_size: dict[int, int]) -> DataFrame:
    """Explode the ``words`` column into one row per window, with its ``size``, ``start`` and ``fingerprint``.

    Vote counts are accumulated once per word as prefix sums, so a window of any size costs eight subtractions. Steps
    are powers of two, so windows start and end on tiles of the smallest step and sums are stored only at tile boundaries.
    """
    key_cols = [name for name in rows.columns if name != "words"]
    overlap = max(step_by_size) - 1
    max_step = max(step_by_size.values())
    tile_words = min(step_by_size.values())
    shift = tile_words.bit_length() - 1
    stride = (MAX_SEGMENT_WORDS - overlap) // max_step * max_step
    packed_windows = _int_array(
        [
            size << 8 | offset
            for size, step in step_by_size.items()
            for offset in range(0, stride, step)
        ]
    )

    def majority_bits(lane: int) -> Column:
        """Return a lane's fingerprint bits, biasing the counters so that only those with a strict majority reach 64."""
        votes = f"after[{lane}] - before[{lane}]"
        return expr(
            f"((({votes} + (63 - (size >> 1)) * {EVERY_BYTE}) >> 6) & {EVERY_BYTE}) << {lane}"
        )

    # Make this non-nullable, or Spark re-evaluates it in a filter and the generated code becomes too large to compile.
    fingerprint = coalesce(
        reduce(
            lambda left, right: left.bitwiseOR(right), map(majority_bits, range(LANES))
        ),
        lit(0),
    )

    def build_tile(start: Column) -> Column:
        return struct(
            *(get("hashes", start + i).alias(f"h{i}") for i in range(tile_words))
        )

    tiles = transform(
        index_range(F.size("hashes") - tile_words + 1, tile_words), build_tile
    )
    indexed_segments = posexplode(
        sliding_windows("tiles", (stride + overlap) // tile_words, stride // tile_words)
    )
    return (
        rows.select(*key_cols, transform("words", _word_feature).alias("hashes"))
        .select(*key_cols, tiles.alias("tiles"))
        .select(*key_cols, indexed_segments.alias("number", "segment"))
        .select(
            *key_cols,
            expr(f"number * {stride} AS origin"),
            _cumulative_votes("segment", tile_words).alias("votes"),
        )
        .withColumn("shape", explode(packed_windows))
        .selectExpr(
            *key_cols, "origin", "votes", "shape >> 8 AS size", "shape & 255 AS first"
        )
        .filter(f"(first + size) >> {shift} < coalesce(size(votes), 0)")
        .selectExpr(
            "*",
            f"votes[first >> {shift}] AS before",
            f"votes[(first + size) >> {shift}] AS after",
        )
        .select(
            *key_cols,
            "size",
            expr("origin + first AS start"),
            fingerprint.alias("fingerprint"),
        )
    )


def _word_feature(word: Column, place: Column) -> Column:
    """Hash a word. Short words are hashed with the next word, as they are common enough to cause false matches."""
    return xxhash64(
        word, when(F.length(word) <= SHORT_WORD_CHARS, get("words", place + 1))
    )


def _cumulative_votes(tiles_col: str, tile_words: int) -> Column:
    """Return vote prefix sums at every tile boundary. Appending copies the array, so it is built in small chunks."""

    def add_tile(sums: Column, tile: Column) -> Column:
        def add_bits(votes: Column, lane: Column) -> Column:
            shifted = (
                call_function("shiftright", tile[f"h{i}"], lane)
                for i in range(tile_words)
            )
            return sum((bits.bitwiseAND(EVERY_BYTE) for bits in shifted), votes)

        return array_append(sums, transform(element_at(sums, -1), add_bits))

    def add_chunk(acc: Column, chunk: Column) -> Column:
        sums = aggregate(chunk, F.slice(element_at(acc, -1), -1, 1), add_tile)
        return array_append(acc, F.slice(sums, 2, TILES_PER_CHUNK))

    # Start at the minimum long value so the highest counter can use all eight bits without overflowing.
    initial = array(array(array_repeat(lit(-(2**63)), LANES))).cast(
        "array<array<array<long>>>"
    )
    return flatten(
        aggregate(
            sliding_windows(tiles_col, TILES_PER_CHUNK, TILES_PER_CHUNK),
            initial,
            add_chunk,
        )
    )


def _block_join_keys(fingerprint_col: str) -> Column:
    """Build one join key per block by packing the window size, block index and block bits."""
    bits = (
        f"({fingerprint_col} >> {block * BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
        for block in range(BLOCKS)
    )
    return array(
        *(
            expr(f"((size * {BLOCKS} + {i}) << {BLOCK_BITS}) | ({value})")
            for i, value in enumerate(bits)
        )
    )


def _int_array(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<int>")


def _idf_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct ``shingles``, their IDF ``weights`` across items, and the ``total_weight``."""
    item_shingles = items.select(
        "item_id",
        explode(array_distinct(hash_shingles("words", shingle_words))).alias("shingle"),
    )
    weights = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / F.count("*")).alias("weight")
    )
    return materialize(
        lookup(item_shingles, weights, ["shingle"])
        .groupBy("item_id")
        .agg(sort_array(collect_list(struct("shingle", "weight"))).alias("entries"))
        .selectExpr(
            "item_id",
            "entries.shingle AS shingles",
            "map_from_entries(entries) AS weights",
            "aggregate(entries.weight, 0D, (total, weight) -> total + weight) AS total_weight",
        )
    )
