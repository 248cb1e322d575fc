"""Term frequencies of words and their stems, computed within a task for one batch of texts at a time."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.arrays import lengths_to_offsets
from staycast.llm.words import WORD_SEPARATOR_PATTERN

STEM_LENGTHS = (4, 5, 6, 7)


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format, sorted by row and column.

    Term ``terms[columns[i]]`` occurs ``counts[i]`` times in text ``rows[i]``.
    """

    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array, terms: pa.Array | None = None) -> TermCounts:
    """Count the given terms in each text, or all terms if none are given. Null texts have no terms.

    A term is a lowercase alphanumeric word or a stem (a word prefix followed by a hyphen). Terms are extracted only
    once per distinct token in the batch.
    """
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    extracted_terms, parent_indices = _extract_terms(tokens.dictionary)
    terms = extracted_terms.unique() if terms is None else terms
    columns = pc.index_in(extracted_terms, terms).fill_null(-1).to_numpy()
    parent_indices = parent_indices[columns >= 0]
    columns = columns[columns >= 0]
    columns = columns[np.argsort(parent_indices)]
    terms_per_token = np.bincount(parent_indices, minlength=len(tokens.dictionary))

    token_ids = tokens.indices.to_numpy()
    sizes = terms_per_token[token_ids]
    num_columns = max(len(terms), 1)
    gather_indices = np.repeat(
        lengths_to_offsets(terms_per_token)[token_ids] - lengths_to_offsets(sizes)[:-1],
        sizes,
    ) + np.arange(sizes.sum())
    rows = np.repeat(pc.list_parent_indices(token_lists).to_numpy(), sizes)
    flat_indices, counts = np.unique(
        rows * num_columns + columns[gather_indices], return_counts=True
    )
    return TermCounts(
        terms, flat_indices // num_columns, flat_indices % num_columns, counts
    )


def _extract_terms(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and stems in the tokens, along with the index of the token each came from."""
    word_lists = pc.split_pattern_regex(
        pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss"), WORD_SEPARATOR_PATTERN
    )
    words = word_lists.flatten()
    parent_indices = pc.list_parent_indices(word_lists).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.utf8_slice_codeunits(words.filter(lengths >= n), 0, n) for n in STEM_LENGTHS
    )
    terms = [
        words.filter(lengths >= 1),
        *(pc.binary_join_element_wise(stem, "", "-") for stem in stems),
    ]
    return pa.concat_arrays(terms), np.concatenate(
        [parent_indices[lengths >= n] for n in (1, *STEM_LENGTHS)]
    )
