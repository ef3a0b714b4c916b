"""Corpus tokenization with a `tokenizers` file, at a fraction of the cost of encoding every text in full.

Byte-level BPE never merges a visible character with the whitespace that follows it. Texts are split into
words at those boundaries, each distinct word in a batch is encoded once, and the results are concatenated
into each text's token IDs. Other tokenizer types fall back to encoding full texts.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from postkin.llm.buffers import (
    Texts,
    counts_to_offsets,
    is_space,
    iter_text_batches,
    in_byte_range,
)

# (rows without the text column, flattened token IDs, per-row offsets into the IDs)
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

# Number of batches whose distinct words are encoded together. Higher values trade memory for speed.
_BATCHES_PER_VOCABULARY = 20
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 64


class TextEncoder:
    """Encodes texts as token IDs followed by `end_id`. Embeds the tokenizer, so executors do not need the file."""

    def __init__(self, tokenizer_path: str, end_id: int = 0):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and all(_is_plain_token(token) for token in config["added_tokens"])
        )
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with `doc_tokens` (token count) and `ids` (token IDs packed as `id_type`)."""
        # Each task has one core, and every extra thread would allocate its own caches.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for rows, ids, offsets in (
            _encode_by_words if self.by_words else _encode_full_texts
        )(tokenizer, batches):
            ids_with_eos = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            with_counts = rows.append_column("doc_tokens", pa.array(np.diff(offsets)))
            yield with_counts.append_column(
                "ids",
                Texts(
                    ids_with_eos.view(np.uint8), offsets * ids_with_eos.itemsize
                ).to_arrow(),
            )


def _is_plain_token(added_token: dict) -> bool:
    """Return whether an added token is visible ASCII and matches regardless of the surrounding text."""
    needs_context = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not needs_context and all(
        "!" <= char <= "~" for char in added_token["content"]
    )


def _encode_full_texts(
    tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[EncodedBatch]:
    for batch, texts in iter_text_batches(batches):
        yield batch.drop_columns("text"), *_encode(tokenizer, texts)


def _encode_by_words(
    tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[EncodedBatch]:
    for group in batched(
        starmap(_split_words, iter_text_batches(batches)), _BATCHES_PER_VOCABULARY
    ):
        vocab = (
            pa.chunked_array([words.dictionary for _, words, _ in group])
            .dictionary_encode()
            .combine_chunks()
        )
        ids_by_word = _encode_words(tokenizer, Texts.of(vocab.dictionary))
        for (rows, words, offsets), start in zip(
            group, counts_to_offsets([len(words.dictionary) for _, words, _ in group])
        ):
            ids = ids_by_word.take(vocab.indices[start:].take(words.indices))
            yield rows, ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]


def _split_words(
    batch: pa.RecordBatch, texts: Texts
) -> tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]:
    """Return the non-text columns, dictionary-encoded words and per-text word offsets.

    None of the results keeps a reference to the text buffer.
    """
    split_mask = _safe_split_mask(texts.data)
    split_mask[texts.bounds] = True
    split_points = np.flatnonzero(split_mask)
    rows = batch.drop_columns("text").take(np.arange(len(batch)))
    return (
        rows,
        Texts(texts.data, split_points).to_arrow().dictionary_encode(),
        np.searchsorted(split_points, texts.bounds),
    )


def _encode_words(tokenizer: Tokenizer, words: Texts) -> pa.ListArray:
    """Return the token IDs of each word.

    Words are concatenated at safe split points for encoding, then separated again using token byte lengths.
    """
    is_boundary = ~_safe_split_mask(words.data)[words.bounds]
    is_boundary[::_WORDS_PER_STRING] = is_boundary[-1] = True
    ids, _ = _encode(tokenizer, Texts(words.data, words.bounds[is_boundary]))
    unique_ids = pa.array(ids).unique().to_numpy()
    token_lengths = np.zeros(unique_ids.max(initial=0) + 1, np.int32)
    token_lengths[unique_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in unique_ids.tolist()
    ]
    offsets = np.searchsorted(
        token_lengths[ids].cumsum(dtype=np.int32),
        words.bounds.astype(np.int32),
        "right",
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _encode(tokenizer: Tokenizer, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs and each text's offset into them."""
    strings = texts.to_arrow().cast(pa.string())
    id_chunks = [np.zeros(0, np.uint32)]
    counts = []
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        chunk = strings[start : start + _STRINGS_PER_CALL].to_pylist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        ]
        id_chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        counts += map(len, ids)
    return np.concatenate(id_chunks), counts_to_offsets(counts)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark positions where ASCII whitespace follows visible ASCII or a character from U+00C0 to U+07FF."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:] = in_byte_range(data, "!", "~")
    mask[2:] |= in_byte_range(data[:-1], "\xc3", "\xdf")
    return mask & np.append(is_space(data), False)
