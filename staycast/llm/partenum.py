"""Generate PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and find those shared by multiple sets.

Sets are grouped into bands by size, so that two similar sets fall in the same or adjacent bands. They are compared in
the smaller set's band, which bounds their Hamming distance. For that band, the element domain is split into partitions
of three parts each, and every subset of two parts yields a signature: the hash of the set's elements in those parts.
One differing element changes two of a partition's signatures and it takes a second to change the third, so similar
sets are guaranteed to share signatures.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from staycast.llm.arrays import mix64

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))

# Use 20% more partitions than needed to guarantee one shared signature. Similar sets then share many, so each set can
# drop its most frequent signatures, such as those of empty subsets.
PARTITIONS_PER_HAMMING_UNIT = 0.6
EXTRA_PARTITIONS = 2

PACKET_SCHEMA = (
    "bucket long, tags binary, owners binary, repeats binary, repeat_owners binary"
)
SHARED_SCHEMA = "doc_id long, signature long"


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``above / below``."""

    above: int
    below: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "PartEnum":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be 1 at most")
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def bands(self, size: int) -> list[tuple[int, int, int]]:
        """Return (band index, partition count, maximum Hamming distance) for each of a set's one or two bands."""
        band, upper, prev_upper = 0, 1, 0
        while upper < size:
            band = band + 1
            prev_upper = upper
            upper = max((upper + 1) * self.below // self.above, upper * 9 // 8)
        band_specs = []
        for band_index, max_size in ((band, upper), (band - 1, prev_upper)):
            if max_size * self.below >= size * self.above:
                num_partitions = (
                    math.ceil(self._differences(max_size) * PARTITIONS_PER_HAMMING_UNIT)
                    + EXTRA_PARTITIONS
                )
                band_specs.append(
                    (band_index, num_partitions, self._differences(min(size, max_size)))
                )
        return band_specs

    def _differences(self, smaller_size: int) -> int:
        return smaller_size * (self.below - self.above) // self.above

    def least_in_common(self, size: int) -> list[int]:
        """Return the minimum number of signatures a set shares with a similar set, for its even and odd bands."""
        min_shared = [0, 0]
        for band, num_partitions, max_distance in self.bands(size):
            min_shared[band % 2] = (
                len(SUBSETS) * num_partitions
                - max_distance
                - min(max_distance, num_partitions)
            )
        return min_shared

    def signatures(self, elements: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one signature array per band for a set of hashes. The lowest bit encodes the band's parity."""
        for band, num_partitions, _ in self.bands(len(elements)):
            part_hashes = mix64(np.arange(num_partitions * PARTS) + (band << 32))
            np.add.at(
                part_hashes, (elements % len(part_hashes)).astype(np.intp), elements
            )
            subset_hashes = (
                part_hashes.reshape(num_partitions, PARTS).T[SUBSETS].sum(axis=1)
            )
            yield mix64(subset_hashes.ravel()) << 1 | band % 2


def pack_signatures(
    scheme: PartEnum, sets: Iterable[tuple[int, np.ndarray]], num_buckets: int
) -> pa.RecordBatch:
    """Pack the signatures of non-empty sets into one row per bucket, reducing the shuffle to a third of its size.

    Within a bucket, a signature is identified by a 32-bit tag; a hash collision only adds a candidate. Two occurrences
    are enough for a bucket to detect a shared signature. The rest are spread evenly across buckets, so that frequent
    signatures do not cause skew.
    """
    set_ids, arrays = zip(
        *(
            (doc_id, array)
            for doc_id, elements in sets
            for array in scheme.signatures(elements)
        )
    )
    hashes = np.concatenate(arrays)
    doc_ids = np.repeat(np.array(set_ids, np.int64), list(map(len, arrays)))
    signatures = ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).astype(
        np.int64
    )

    is_overflow = pd.Index(signatures).duplicated()
    is_overflow[is_overflow] = pd.Index(signatures[is_overflow]).duplicated()
    bucketed_indices = np.flatnonzero(~is_overflow)
    sort_keys = np.sort(signatures[bucketed_indices] >> 32 << 32 | bucketed_indices)
    order = sort_keys & 0xFFFFFFFF
    split_points = np.searchsorted(sort_keys, np.arange(1, num_buckets) << 32)
    columns = {
        "tags": np.split(signatures[order].astype(np.uint32), split_points),
        "owners": np.split(doc_ids[order], split_points),
        "repeats": np.array_split(signatures[is_overflow], num_buckets),
        "repeat_owners": np.array_split(doc_ids[is_overflow], num_buckets),
    }
    packed = {
        name: [chunk.tobytes() for chunk in chunks] for name, chunks in columns.items()
    }
    return pa.record_batch({"bucket": np.arange(num_buckets), **packed})


def unpack_shared(packets: pa.Table) -> pa.Table:
    """Unpack all rows of one bucket and return the occurrences of signatures that appear more than once."""

    def unpack_column(name: str, dtype: type = np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(packets[name].to_pylist()), dtype)

    tags = unpack_column("tags", np.uint32).astype(np.int64)
    is_shared = pd.Index(tags).duplicated(keep=False)
    doc_ids = np.concatenate(
        [unpack_column("owners")[is_shared], unpack_column("repeat_owners")]
    )
    signatures = np.concatenate(
        [packets["bucket"][0].as_py() << 32 | tags[is_shared], unpack_column("repeats")]
    )
    return pa.table({"doc_id": doc_ids, "signature": signatures})
