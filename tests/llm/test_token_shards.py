from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import token_shards
from staycast.llm.byte_pairs import BytePairTokenizer
from staycast.llm.feistel import permute
from staycast.llm.jobs import RANK_FILE
from staycast.llm.token_shards import read_token_shards, write_token_shards
from staycast.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpora import documents, random_text, with_edge_case_rows

TEXTS = [
    random_text(3000, 0),
    None,
    "",
    "<|endoftext|> 梦",
    *(random_text(seed, seed) for seed in range(60)),
    random_text(5, 5),
]
LENGTH, SHARD_SEQUENCES = 32, 100
FRAGMENTS = st.one_of(
    st.text(max_size=3), st.sampled_from([*" \n\x0b\x1c\x85\xa0\u2003", "  ", "'s"])
)


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.load(resolve_vocabulary_path(RANK_FILE))


def write(docs_df, folder: Path, seed: int = 0):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_shards, "PACK_BYTES", 10_000)
        return write_token_shards(
            docs_df,
            resolve_vocabulary_path(RANK_FILE),
            str(folder),
            LENGTH,
            SHARD_SEQUENCES,
            seed,
        )


def read_shard_files(folder: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted((folder / "shards").iterdir())
    }


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> tuple[Path, list]:
    folder = tmp_path_factory.mktemp("shards") / "with space%20"
    return (
        folder,
        write(with_edge_case_rows(documents(spark, TEXTS)), folder)
        .orderBy("sequence_no")
        .collect(),
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 50_000])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, seed=1)) == list(range(size))


def test_permutation_is_deterministic_and_uncorrelated_across_seeds():
    values = np.arange(50_000)
    permutations = [values, permute(values, 50_000, 1), permute(values, 50_000, 2)]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.02
    assert list(permute(values[77:80], 50_000, 1)) == list(permutations[1][77:80])


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_encoding_distinct_words_matches_encoding_full_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]
    assert [
        list(doc_tokens) for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_documents_round_trip_through_shard_files(written, tokenizer):
    folder, index = written
    shards = list(read_shard_files(folder).values())
    assert {len(data) for data in shards[:-1]} == {2 * LENGTH * SHARD_SEQUENCES}
    assert (
        sorted(row.slot for row in index)
        == [row.sequence_no for row in index]
        != [row.slot for row in index]
    )
    assert sum(map(len, shards)) == 2 * LENGTH * len(index)

    stream = np.concatenate(
        [
            np.frombuffer(shards[row.shard], "<u2", LENGTH, row.byte_offset)
            for row in index
        ]
    ).tolist()
    doc_offsets = {
        doc_id: row.sequence_no * LENGTH + start
        for row in index
        for doc_id, start in row.documents
    }
    tokens_by_doc = {
        doc_id: stream[start : stream.index(tokenizer.end_of_text, start)]
        for doc_id, start in doc_offsets.items()
    }
    assert [
        tokenizer.encoding.decode(tokens_by_doc[i]) for i in range(len(tokens_by_doc))
    ] == [text or "" for text in TEXTS]
    assert sum(row.n_tokens for row in index) == sum(
        len(doc_tokens) + 1 for doc_tokens in tokens_by_doc.values()
    )


def test_read_resumes_from_start_slot(spark, written):
    folder, index = written
    remaining_rows = sorted(
        read_token_shards(spark, str(folder), start_slot=150).collect()
    )
    assert [row.slot for row in remaining_rows] == list(range(150, len(index)))
    assert (
        b"".join(row.data for row in remaining_rows)
        == b"".join(read_shard_files(folder).values())[150 * 2 * LENGTH :]
    )


def test_resumed_write_with_different_partitioning_produces_identical_shards(
    spark, written, tmp_path, monkeypatch
):
    docs_df = documents(spark, TEXTS).repartition(11)
    original_write_shards = token_shards._write_shards

    def write_then_fail(*args) -> None:
        original_write_shards(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(token_shards, "_write_shards", write_then_fail)
        write(docs_df, tmp_path)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "shards").iterdir()
    }
    assert not (tmp_path / "manifest.json").exists()

    write(docs_df, tmp_path)

    assert read_shard_files(tmp_path) == read_shard_files(written[0])
    assert initial_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path, seed=1)


def test_empty_input_writes_manifest_without_shards(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).collect() == []
    assert read_token_shards(spark, str(tmp_path)).collect() == []
