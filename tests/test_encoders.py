import re
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from postkin.functions.encoders import SentenceEncoder, WordHashEncoder, embed
from postkin.functions.text import WHITE_SPACE
from tests.support import assert_rows


def test_word_hash_embedding_depends_only_on_distinct_words():
    encode = WordHashEncoder().load()
    original, reordered, unrelated, blank, empty = encode(
        pa.array(["Red Äpfel 猫", " 猫 äpfel\nred red", "pear", " \t", ""])
    )
    assert (original == reordered).all() and (
        original == encode(pa.array(["Red Äpfel 猫"]))[0]
    ).all()
    assert (
        np.linalg.norm(original) == pytest.approx(1) and abs(original @ unrelated) < 0.6
    )
    assert not blank.any() and not empty.any() and not encode(pa.array([""])).any()


@settings(
    database=None,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(WHITE_SPACE)), min_size=1
    )
)
def test_embedding_is_independent_of_batching(texts):
    encode = WordHashEncoder().load()
    assert (
        encode(pa.array(texts)) == [encode(pa.array([text]))[0] for text in texts]
    ).all()


def test_long_text_is_not_truncated():
    first, second = WordHashEncoder().load()(
        pa.array(["word " * 50_000 + "yes", "word " * 50_000 + "no"])
    )
    assert first @ second == pytest.approx(0.5)


def test_embed_accepts_custom_encoder_and_validates_dimension(spark):
    def make_encoder(dimension):
        def encode(texts):
            return [[len(text), 1] for text in texts.to_pylist()]

        return SimpleNamespace(dimension=dimension, load=lambda: encode)

    texts_df = spark.createDataFrame([("a",), ("abc",)], "text string")
    assert_rows(
        texts_df.select("text", embed("text", make_encoder(2))),
        [("a", [1.0, 1.0]), ("abc", [3.0, 1.0])],
    )
    with pytest.raises(PythonException, match="3 finite numbers"):
        texts_df.select(embed("text", make_encoder(3))).collect()


class WordTokenizer:
    def __call__(self, text, **kwargs):
        return {"offset_mapping": [match.span() for match in re.finditer(r"\S+", text)]}

    def num_special_tokens_to_add(self):
        return 2


class CountingModel:
    """Stub for a pretrained model that counts `a` and `b` in the first three words of each text."""

    max_seq_length, tokenizer = 5, WordTokenizer()

    def encode(self, texts):
        return np.array(
            [[text.split()[:3].count(word) for word in "ab"] for text in texts]
        )


def test_sentence_encoder_chunks_long_text(monkeypatch):
    stub_module = SimpleNamespace(SentenceTransformer=lambda name: CountingModel())
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)
    vectors = SentenceEncoder(dimension=2).load()(pa.array(["a b", "a a a b b", ""]))
    assert vectors.tolist() == [[1, 1], [1.5, 1], [0, 0]]
