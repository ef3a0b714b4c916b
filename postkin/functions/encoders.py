"""Text encoders and the Arrow UDF that runs them on executors."""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from postkin.functions.matrices import slice_batches, to_vectors, unit_rows
from postkin.schemas import DIMENSION

EncodeFn = Callable[[pa.Array], np.ndarray]


class Encoder(Protocol):
    """A lightweight, picklable specification of a text embedding model."""

    dimension: int

    def load(self) -> EncodeFn:
        """Return a function that encodes a batch of texts as a matrix, one row per text. Called once per task."""


@dataclass(frozen=True)
class WordHashEncoder:
    """Signed feature hashing of a text's distinct lower-cased words (Weinberger et al., ICML 2009).

    Requires no model files and supports any writing system, but captures word overlap rather than semantics.
    A text with no words is encoded as the zero vector.
    """

    dimension: int = DIMENSION

    def load(self) -> EncodeFn:
        return self._encode

    def _encode(self, texts: pa.Array) -> np.ndarray:
        word_sets = [set(text.lower().split()) for text in texts.to_pylist()]
        hashes = np.fromiter(
            map(zlib.crc32, map(str.encode, chain.from_iterable(word_sets))),
            dtype=np.int64,
        )
        row_indices = np.repeat(
            np.arange(len(texts)), [len(words) for words in word_sets]
        )
        matrix = np.zeros((len(texts), self.dimension), dtype=np.float32)
        np.add.at(
            matrix,
            (row_indices, (hashes >> 1) % self.dimension),
            np.where(hashes & 1, 1, -1).astype(np.float32),
        )
        return unit_rows(matrix)


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained `sentence-transformers` model. This optional dependency must be installed on every executor.

    Texts that exceed the model's maximum sequence length are split into chunks, whose embeddings are averaged.
    """

    model: str = "all-MiniLM-L6-v2"
    dimension: int = DIMENSION

    def load(self) -> EncodeFn:
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(self.model)
        max_chunk_tokens = (
            model.max_seq_length - model.tokenizer.num_special_tokens_to_add()
        )

        def split_into_chunks(text: str) -> list[str]:
            spans = model.tokenizer(
                text, add_special_tokens=False, return_offsets_mapping=True
            )["offset_mapping"]
            split_offsets = [
                start for start, _ in spans[max_chunk_tokens::max_chunk_tokens]
            ]
            return [
                text[start:end]
                for start, end in zip([0, *split_offsets], [*split_offsets, len(text)])
            ]

        def encode(texts: pa.Array) -> np.ndarray:
            chunked_texts = [split_into_chunks(text) for text in texts.to_pylist()]
            chunk_counts = np.array([len(chunks) for chunks in chunked_texts])
            vectors = model.encode(
                [chunk for chunks in chunked_texts for chunk in chunks]
            )
            return (
                np.add.reduceat(vectors, np.cumsum(chunk_counts) - chunk_counts)
                / chunk_counts[:, None]
            )

        return encode


DEFAULT_ENCODER = WordHashEncoder()


def embed(text: Column | str, encoder: Encoder = DEFAULT_ENCODER) -> Column:
    """Compute embeddings for a non-null text column. Stateless, so it also works on streaming DataFrames."""

    @F.arrow_udf(ArrayType(FloatType()))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in slice_batches(batches):
            matrix = np.asarray(encode(texts), dtype=np.float32)
            if (
                matrix.shape != (len(texts), encoder.dimension)
                or not np.isfinite(matrix).all()
            ):
                raise ValueError(
                    f"{encoder} must give {encoder.dimension} finite numbers for each text"
                )
            yield to_vectors(matrix)

    return encode_texts(text)
