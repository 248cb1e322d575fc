"""NumPy and Arrow helpers that run on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Tokenizing needs about 30x the input size in memory, so text is processed in chunks of this many bytes.
SPLIT_BYTES = 1_000_000


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the seeded, bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound task memory.

    Python workers are reused across tasks, so unused Arrow memory is released to the OS after every batch.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
        for start, stop in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of word hashes and each text's offsets into it."""
    chunks = [
        chunk["text"]
        for chunk in chunk_text_batches([pa.record_batch({"text": texts})], SPLIT_BYTES)
    ]
    hashes, counts = map(
        np.concatenate, zip(*map(_hash_and_count_words, chunks or [texts]), strict=True)
    )
    return hashes, lengths_to_offsets(counts)


def _hash_and_count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    words = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return vocab_hashes[words.indices.to_numpy()], counts


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute one hash for each sliding window of ``ngram_size`` consecutive hashes."""
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)
