import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.arrays import hash_words


def test_hash_words_splits_large_batch_into_chunks(monkeypatch):
    # Synthetic test data.
    texts = [
        " ".join(f"word{(row + position) % 50}" for position in range(300))
        for row in range(1_500)
    ] + [None, ""]
    per_text_hashes = [hash_words(pa.array([text], pa.string()))[0] for text in texts]
    original_split = pc.ascii_split_whitespace
    chunk_sizes = []
    monkeypatch.setattr(
        pc,
        "ascii_split_whitespace",
        lambda chunk: chunk_sizes.append(chunk.nbytes) or original_split(chunk),
    )

    hashes, offsets = hash_words(pa.array(texts))

    assert max(chunk_sizes) < 1_100_000 < sum(chunk_sizes) / 2
    assert np.array_equal(hashes, np.concatenate(per_text_hashes))
    assert list(np.diff(offsets)) == [300] * 1_500 + [0, 0]
