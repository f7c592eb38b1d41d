"""Encode batches of text using the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    With `by_word`, each distinct word is encoded once and cached, up to `CACHE_BYTES`. This is
    several times faster and produces the same ids, provided the tokenizer drops whitespace and
    never merges across it. It gives incorrect results for tokenizers that encode whitespace.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        word_ids = pa.concat_arrays([self._word_ids, self._encode_each(new_words)])
        if self._words.nbytes + self._word_ids.nbytes < CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, by_word: bool
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker's encoder.

    Workers retain broadcast values across tasks, so the encoder and its word cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            # Disable tokenizer threads because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = Encoder(state["definition"], by_word)
        return state["encoder"]

    return get_encoder
