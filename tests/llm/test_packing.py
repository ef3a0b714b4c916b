import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postkin.llm.packing import RoundRobinScheduler, pack_documents, assemble_sequences
from postkin.llm.queries import TOKENIZER_FILE, build_packing_manifest
from postkin.llm.tokens import TextEncoder
from tests.llm.corpora import make_corpus, edge_case_docs, random_text
from tests.support import SMALL_BATCH_SETTINGS, collect_sorted, settings


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    fragments = [
        *" \n\t\r\x0b\x1c\x85  　",
        "  ",
        "it",
        "'s",
        "'",
        "é",
        "à",
        "日本",
        "😀",
        "42",
        "...",
        "\x00",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(25)))
        for _ in range(3_000)
    ]
    encoder = TextEncoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.by_words == (name == TOKENIZER_FILE)
    encoded = pa.Table.from_batches(
        encoder(pa.table({"text": texts, "number": range(3_000)}).to_batches(70))
    )
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoded["ids"].to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


@given(
    st.lists(st.tuples(st.integers(1, 200), st.integers(1, 9)), min_size=1, max_size=5),
    st.integers(1, 40),
    st.integers(1, 12),
)
def test_scheduler_matches_sequential_deficit_round_robin(sources, window, packet):
    token_counts, weights = zip(*sources)
    scheduler = RoundRobinScheduler(token_counts, weights, window, packet)
    expected = []
    deficits = [0] * len(token_counts)
    sent = [0] * len(token_counts)
    while len(expected) < sum(token_counts):
        for source, quantum in enumerate(scheduler.quanta.tolist()):
            deficits[source] += quantum / 2**16
            while deficits[source] >= packet and sent[source] < token_counts[source]:
                expected += [
                    (source, i)
                    for i in range(
                        sent[source], min(sent[source] + packet, token_counts[source])
                    )
                ]
                sent[source] += packet
                deficits[source] -= packet

    actual = [None] * len(expected)
    queues = np.arange(len(token_counts))
    for source, start, position, length in zip(
        *scheduler.place(queues, 0 * queues, np.array(token_counts))
    ):
        assert position // window == (position + length - 1) // window
        actual[position : position + length] = [
            (source, start + offset) for offset in range(length)
        ]
    assert actual == expected


def test_sequences_match_source_weights_regardless_of_partitioning(spark):
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    encoder = TextEncoder(tokenizer_path())
    docs = [
        (doc_id, random_text(30, doc_id), list(weights)[doc_id % 3])
        for doc_id in range(120)
    ]
    columns = ["sequence_id", "offset", "source", "length", "doc_id", "start"]
    pieces = collect_sorted(
        pack_documents(
            make_corpus(spark, docs), encoder, weights, window=128, packet=1
        ),
        *columns,
    )
    token_counts = Counter()
    for sequence_id, _, source, length, *_ in pieces:
        token_counts[sequence_id, source] += length
    first_exhausted_at = max(
        sequence_id for sequence_id, source in token_counts if source == "a"
    )
    assert first_exhausted_at > 50
    for source, weight in weights.items():
        source_counts = np.array(
            [
                token_counts[sequence_id, source]
                for sequence_id in range(first_exhausted_at)
            ]
        )
        assert np.abs(np.cumsum(source_counts - 128 * weight)).max() < 3
    with settings(spark, SMALL_BATCH_SETTINGS):
        repacked_df = pack_documents(
            make_corpus(spark, reversed(docs), 5),
            encoder,
            weights,
            window=128,
            packet=1,
        )
        assert collect_sorted(repacked_df, *columns) == pieces


def test_edge_case_tokens_are_packed_exactly_once(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs_df = make_corpus(spark, edge_case_docs())
    sequences = (
        assemble_sequences(
            pack_documents(docs_df, TextEncoder(tokenizer_path())), pad_id=7
        )
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    )
    reconstructed = defaultdict(list)
    for piece in build_packing_manifest(docs_df).orderBy("start").collect():
        ids = token_stream[1024 * piece.sequence_id + piece.offset :][: piece.length]
        assert (piece.start, piece.ids_crc32) == (
            len(reconstructed[piece.doc_id, piece.copy]),
            zlib.crc32(ids),
        )
        reconstructed[piece.doc_id, piece.copy] += ids.tolist()
    expected = [
        (doc[0], (*tokenizer.encode(doc[1] or "", add_special_tokens=False).ids, 0))
        for doc in edge_case_docs()
    ]
    assert Counter(
        (doc_id, tuple(ids)) for (doc_id, _), ids in reconstructed.items()
    ) == Counter(expected)
    n_tokens = sum(len(ids) for _, ids in expected)
    assert (
        sum(sum(sequence.piece_lengths) for sequence in sequences)
        == n_tokens
        > len(token_stream) - 1024
    )
    assert set(token_stream[n_tokens:]) == {7}


def test_missing_source_weight_raises(spark):
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(
            make_corpus(spark, [(1, "a", "web"), (2, "b", None)]),
            TextEncoder(tokenizer_path()),
            {"web": 1},
        )
