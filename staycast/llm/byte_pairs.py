"""Batch byte-level BPE tokenization using a tiktoken rank file."""

import base64
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from staycast.llm.arrays import lengths_to_offsets

# Pre-tokenizer regex that the rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This byte never occurs in valid UTF-8, so it is safe to use as a delimiter.
_SPLIT_MARKER = b"\xff"
_LEADING_WHITESPACE_PATTERN = r"^ ($|[\s\x0B\x{85}\p{Z}])"


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE tokenizer whose end-of-text token id is the highest rank in the file plus one."""

    encoding: tiktoken.Encoding
    end_of_text: int

    @classmethod
    def load(cls, rank_file: str) -> "BytePairTokenizer":
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(encoding, max(ranks.values()) + 1)

    @property
    def dtype(self) -> str:
        return "<u2" if self.end_of_text < 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_of_text`` after each text, and the per-text offsets.

        The pre-tokenizer always splits before a space that is not followed by whitespace, so the segments between
        these boundaries can be deduplicated and encoded only once.
        """
        split = pc.split_pattern(
            pc.replace_substring(texts.cast(pa.binary()), b" ", _SPLIT_MARKER + b" "),
            _SPLIT_MARKER,
        )
        parts = split.flatten().cast(pa.string())
        text_offsets = split.offsets.to_numpy()
        dict_parts = parts.dictionary_encode()
        starts_word = pc.invert(
            pc.match_substring_regex(dict_parts.dictionary, _LEADING_WHITESPACE_PATTERN)
        ).take(dict_parts.indices)
        is_boundary = np.append(starts_word.to_numpy(zero_copy_only=False), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, parts), ""
        ).dictionary_encode()
        ids_per_word = list(
            map(
                self.encoding.encode_ordinary,
                words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        flat_ids = np.fromiter(chain.from_iterable(ids_per_word), self.dtype)
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids_per_word))), flat_ids
        ).take(words.indices)
        offsets = tokens.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return np.insert(
            tokens.values.to_numpy(), offsets[1:], self.end_of_text
        ), offsets + np.arange(len(offsets))
