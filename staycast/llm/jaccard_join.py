"""Near-duplicate clustering using an exact self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by the one with the smallest id.
2. Representatives are bucketed by PartEnum signature, so any two similar sets share at least one bucket.
3. Each bucket member is compared with a single pivot, which connects a near-duplicate cluster in linear time.
4. Bucket members that are still in different components are compared pairwise, so no match is missed.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from staycast.llm import partenum
from staycast.llm.arrays import (
    lengths_to_offsets,
    hash_ngrams,
    chunk_text_batches,
    hash_words,
)
from staycast.llm.components import component_roots
from staycast.llm.partenum import PartEnum
from staycast.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    materialize,
    stored_result,
    select_document_texts,
    tile,
)
from staycast.operators.keys import lookup

CHUNK_BYTES = 6_000_000
SHINGLES_PER_PACKET_BUCKET = 1_000_000
HOT_BUCKET_THRESHOLD = 16
TILE_MEMBERS = 1_000


@stored_result
def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per document.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingle set holds the 64-bit hashes of its
    distinct n-grams of ``shingle_words`` words; shorter texts produce a single shingle. Two documents are connected if
    their similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component and
    ``class_id`` is the smallest id with an identical set. Null or blank texts have no shingles and match nothing, not
    even each other. Texts are not truncated, null and duplicate ids are handled by ``deduplicate_by_id``, and an empty
    input returns no rows.
    """
    scheme = PartEnum.for_threshold(threshold)
    texts = select_document_texts(docs)
    sizes = _assign_size_classes(texts, shingle_words, scheme)
    skipped_ids = sizes.filter("doc_id != class_id OR size = 0").select("doc_id")
    shared_signatures = _find_shared_signatures(
        texts.join(with_join_hint(skipped_ids), "doc_id", "left_anti"),
        sizes,
        shingle_words,
        scheme,
    )

    candidates = materialize(_prefix_filter_signatures(shared_signatures, sizes))
    candidate_texts = texts.join(
        with_join_hint(candidates.select("doc_id", "crowded"), candidates.count()),
        "doc_id",
    )
    sets = materialize(_shingle_documents(candidate_texts, shingle_words))
    members = _bucket_by_signature(candidates, scheme).unionByName(
        _bucket_by_rare_shingle(sets.filter("crowded"), scheme)
    )
    roots = _find_component_roots(materialize(members), sets, scheme)

    labels = with_join_hint(roots.withColumnRenamed("node", "class_id"), roots.count())
    return sizes.join(labels, "class_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, class_id) AS component_id",
        "class_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` cluster, preserving all columns."""
    duplicates = (
        jaccard_components(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(
        with_join_hint(duplicates, duplicates.count()), "doc_id", "left_anti"
    )


def _build_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(pc.ascii_lower(batch["text"]))
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)

    def distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_words:
            return hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
        shingles = np.sort(ngram_hashes[start : stop - shingle_words + 1])
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    return [
        distinct_shingles(start, stop) for start, stop in pairwise(offsets.tolist())
    ]


def _assign_size_classes(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Compute each document's shingle set ``size``, ``class_id`` and ``least_in_common``."""
    fields = [("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary())]
    schema = pa.schema([*fields, ("least_in_common", pa.list_(pa.int32()))])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, CHUNK_BYTES):
            sets = _build_shingle_sets(batch, shingle_words)
            sizes = list(map(len, sets))
            digests = list(map(xxhash.xxh3_128_digest, sets))
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    sizes,
                    digests,
                    list(map(scheme.least_in_common, sizes)),
                ],
                schema,
            )

    summaries = materialize(
        texts.mapInArrow(
            summarise,
            "doc_id long, size long, digest binary, least_in_common array<int>",
        )
    )
    classes = summaries.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    labeled = lookup(summaries, classes, ["digest"]).withColumn(
        "class_id", expr("if(size = 0, doc_id, class_id)")
    )
    return materialize(labeled.drop("digest"))


def _find_shared_signatures(
    texts: DataFrame, sizes: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    total_shingles = (
        sizes.filter("doc_id = class_id").agg(F.sum("size")).first()[0] or 0
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_PACKET_BUCKET), num_partitions
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, CHUNK_BYTES):
            sets = zip(
                batch["doc_id"].to_pylist(),
                _build_shingle_sets(batch, shingle_words),
                strict=True,
            )
            yield partenum.pack_signatures(scheme, sets, num_buckets)

    packets = texts.mapInArrow(pack_batches, partenum.PACKET_SCHEMA)
    return packets.groupBy("bucket").applyInArrow(
        partenum.unpack_shared, partenum.SHARED_SCHEMA
    )


def _prefix_filter_signatures(
    shared_signatures: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return the documents that share enough signatures to match, each with its prefix of rarest signatures.

    If two sets have t signatures in common, the rarest of these is not among the t - 1 most frequent of either.
    A document is flagged ``crowded`` if its prefix still contains a hot signature (above ``HOT_BUCKET_THRESHOLD``).
    """
    eligible = materialize(
        shared_signatures.groupBy("doc_id", expr("int(signature & 1) AS band"))
        .agg(collect_set("signature").alias("signatures"), count("*").alias("found"))
        .join(sizes, "doc_id")
        .selectExpr(
            "doc_id",
            "size",
            "band",
            "signatures",
            "found - least_in_common[band] + 1 AS needed",
        )
        .filter("needed > 0")
    )
    occurrences = eligible.selectExpr(
        "doc_id", "size", "band", "needed", "explode(signatures) AS signature"
    )
    frequencies = occurrences.groupBy("signature").agg(count("*").alias("frequency"))
    return (
        lookup(occurrences, frequencies, ["signature"])
        .groupBy("doc_id", "size", "band", "needed")
        .agg(
            expr(
                "slice(sort_array(collect_list(struct(frequency, signature))), 1, needed) AS rarest"
            )
        )
        .groupBy("doc_id", "size")
        .agg(
            expr(
                "filter(flatten(collect_list(rarest)), entry -> entry.frequency > 1) AS rarest"
            )
        )
        .filter("size(rarest) > 0")
        .withColumn("crowded", array_max("rarest.frequency") > HOT_BUCKET_THRESHOLD)
    )


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, CHUNK_BYTES):
            sets = _build_shingle_sets(batch, shingle_words)
            elements = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, sets))),
                np.concatenate(sets).view(np.int64),
            )
            yield batch.select(["doc_id", "crowded"]).append_column(
                "elements", elements
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, crowded boolean, elements array<long>"
    )


def _bucket_by_signature(candidates: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the members of the small signature buckets, deduplicating buckets with identical members.

    ``reach`` is the maximum size of a set that the member can match through this bucket.
    """
    return (
        candidates.selectExpr(
            "struct(doc_id, size, crowded) AS member", "inline(rarest)"
        )
        .filter(col("frequency") <= HOT_BUCKET_THRESHOLD)
        .groupBy("signature")
        .agg(sort_array(collect_list("member")).alias("members"))
        .filter("size(members) > 1 AND array_contains(members.crowded, false)")
        .groupBy("members")
        .agg(F.min("signature").alias("bucket"))
        .selectExpr("bucket", "inline(members)")
        .selectExpr(
            "bucket",
            "doc_id",
            "size",
            f"size * {scheme.below} div {scheme.above} AS reach",
            "0D AS oddness",
        )
    )


def _bucket_by_rare_shingle(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign finer buckets to documents with hot signatures, which shared boilerplate alone can cause.

    Two such documents share the bucket of their rarest common shingle. Their overlap is bounded by the shingles from
    that position on in either set, which gives a tight ``reach``. ``oddness`` is the sum of inverse shingle
    frequencies, so it is low for typical documents.
    """
    elements = sets.selectExpr("doc_id", "explode(elements) AS bucket")
    frequencies = elements.groupBy("bucket").agg(count("*").alias("frequency"))
    return (
        lookup(elements, frequencies, ["bucket"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("frequency", "bucket"))).alias("ranked"),
            count("*").alias("size"),
        )
        .withColumn(
            "oddness",
            expr(
                "aggregate(ranked.frequency, 0D, (total, frequency) -> total + 1 / frequency)"
            ),
        )
        .selectExpr("doc_id", "size", "oddness", "posexplode(ranked) AS (place, entry)")
        .withColumn(
            "reach",
            expr(
                f"(size - place) * {scheme.above + scheme.below} div {scheme.above} - size"
            ),
        )
        .filter(
            f"entry.frequency > 1 AND (size - place) * {scheme.below} >= size * {scheme.above}"
        )
        .select("entry.bucket", "doc_id", "size", "reach", "oddness")
    )


def _find_component_roots(
    members: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the roots of the connected components formed by all matching pairs within buckets."""
    pivots = members.groupBy("bucket").agg(
        F.min(struct("oddness", "doc_id", "size", "reach")).alias("pivot"),
        F.min("size").alias("least_size"),
    )
    non_pivots = materialize(
        lookup(members, pivots, ["bucket"]).filter(
            "doc_id != pivot.doc_id AND reach >= least_size"
        )
    )
    pivot_pairs = non_pivots.filter(
        "reach >= pivot.size AND pivot.reach >= size"
    ).selectExpr("doc_id AS a", "pivot.doc_id AS b")
    roots = component_roots(_links(pivot_pairs.distinct(), sets, scheme))

    remaining_pairs = materialize(
        _cross_component_pairs(
            non_pivots.select("bucket", "doc_id", "size", "reach"), roots
        )
    )
    if remaining_pairs.isEmpty():
        return roots
    root_edges = materialize(
        _links(remaining_pairs, sets, scheme).select("a_root", "b_root").distinct()
    )
    return roots if root_edges.isEmpty() else component_roots(roots.union(root_edges))


def _cross_component_pairs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return distinct same-bucket pairs from different components, without self-joining a bucket's largest component."""
    labeled = members.join(
        with_join_hint(roots.withColumnRenamed("node", "doc_id"), roots.count()),
        "doc_id",
        "left",
    )
    labeled = labeled.withColumn("root", coalesce("root", "doc_id"))
    mixed_buckets = (
        labeled.groupBy("bucket", "root")
        .agg(count("*").alias("members"))
        .groupBy("bucket")
        .agg(
            F.max(struct("members", "root"))["root"].alias("main"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    mixed_members = materialize(
        lookup(labeled, mixed_buckets.drop("components"), ["bucket"])
    )
    member = struct("doc_id", "size", "reach", "root", "main")
    row_weight = lit(1 / TILE_MEMBERS)
    minority_members = mixed_members.filter("root != main").select(
        "bucket", member.alias("a")
    )
    minority_members, all_members = tile(
        minority_members,
        mixed_members.select("bucket", member.alias("b")),
        "bucket",
        row_weight,
        row_weight,
    )
    return (
        minority_members.join(all_members.hint("merge"), "tile")
        .filter(
            "(b.root = b.main OR a.root < b.root) AND a.reach >= b.size AND b.reach >= a.size"
        )
        .selectExpr(
            "a.doc_id AS a", "b.doc_id AS b", "a.root AS a_root", "b.root AS b_root"
        )
        .distinct()
    )


def _links(pairs: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Keep the document pairs (``a``, ``b``) whose Jaccard similarity meets the threshold."""
    joined = pairs
    for side in "ab":
        joined = joined.join(
            sets.selectExpr(f"doc_id AS {side}", f"elements AS {side}_set").hint(
                "merge"
            ),
            side,
        )
    overlap = size(array_intersect("a_set", "b_set"))
    total_size = size("a_set") + size("b_set")
    is_match = (
        overlap.cast("long") * (scheme.above + scheme.below)
        >= total_size.cast("long") * scheme.above
    )
    return joined.filter(is_match).select(*pairs.columns)
