import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import piece_merges
from staycast.llm.arrays import mix64
from staycast.llm.jobs import PIECE_MODEL
from staycast.llm.piece_merges import PieceVocabulary
from staycast.llm.sentence_pieces import decode_pieces, encode_pieces
from staycast.llm.vocabularies import resolve_vocabulary_path
from staycast.sources.tables import create_small_df
from tests.llm.corpora import documents, random_text, with_edge_case_rows

TEXTS = [
    random_text(20_000, 0),
    "",
    " ",
    "  two  spaces \n\tand <s> 梦😀\x00",
    " " * 300 + "x",
    "a" * 500,
    "there" * 99,
]
FRAGMENTS = st.one_of(
    st.text(max_size=5),
    st.sampled_from([" ", "  ", "the", "ing", "====", "tion", "\n"]),
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return resolve_vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> PieceVocabulary:
    return PieceVocabulary.load(model_file)


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=4
    ),
    dropout=st.floats(0, 1),
)
def test_round_trip_is_lossless_for_any_dropout(vocabulary, library, texts, dropout):
    keys = mix64(np.arange(len(texts)))
    assert vocabulary.decode(vocabulary.encode(texts, keys, dropout)).to_pylist() == [
        text.encode() for text in texts
    ]
    sanitized_texts = [text.replace("▁", "") for text in texts]
    assert vocabulary.encode(sanitized_texts, keys, 0.0).to_pylist() == library.encode(
        sanitized_texts
    )


def test_heap_and_vectorized_encoders_drop_same_merges(vocabulary, monkeypatch):
    texts = [random_text(400, 1), "international understanding " * 20]
    keys = mix64(np.arange(2))
    vectorized_ids = vocabulary.encode(texts, keys, 0.3)
    monkeypatch.setattr(piece_merges, "RUN_WIDTHS", (1,))
    assert vocabulary.encode(texts, keys, 0.3) == vectorized_ids


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_token_count_with_dropout_matches_sentencepiece(vocabulary, library, dropout):
    sampled_ids = library.encode(TEXTS[0], enable_sampling=True, alpha=dropout)
    assert len(
        vocabulary.encode(TEXTS[:1], mix64(np.arange(1)), dropout).values
    ) == pytest.approx(len(sampled_ids), rel=0.01)


def test_ids_without_dropout_match_sentencepiece(spark, model_file, library):
    encoded_df = encode_pieces(
        with_edge_case_rows(documents(spark, [*TEXTS, None])), model_file, dropout=0
    )
    expected = [(i, ids, len(ids), True) for i, ids in enumerate(library.encode(TEXTS))]
    assert sorted(encoded_df.collect()) == [*expected, (len(TEXTS), None, None, True)]


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(
    spark, model_file, library
):
    docs = documents(spark, [random_text(100, 0)] * 12)

    def get_segmentations(df, seed: int) -> list[tuple]:
        return [
            tuple(row.piece_ids)
            for row in sorted(encode_pieces(df, model_file, seed=seed).collect())
        ]

    first = get_segmentations(docs, 0)
    second = get_segmentations(docs, 1)
    assert first == get_segmentations(docs.repartition(30), 0)
    assert len({*first, *second}) == 24
    assert {library.decode(list(ids)) for ids in first + second} == {
        random_text(100, 0)
    }


def test_decode_restores_original_texts(spark, model_file):
    docs = documents(spark, [*TEXTS, "a ▁ mark▁", None])
    decoded_df = decode_pieces(encode_pieces(docs, model_file, dropout=0.4), model_file)
    assert sorted(decoded_df.select("doc_id", "text").collect()) == sorted(
        docs.collect()
    )
    assert (
        decode_pieces(encode_pieces(docs.limit(0), model_file), model_file).collect()
        == []
    )


def test_decode_handles_control_and_invalid_ids(spark, model_file, library):
    ids = [
        1,
        library.piece_to_id("▁a"),
        None,
        -5,
        99_999,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        decode_pieces(
            create_small_df(spark, [(ids,)], "piece_ids array<int>"), model_file
        )
        .first()
        .text
        == "a�"
    )
