"""Tokenization of documents into chunks of token ids that fit in a training sequence."""

import string
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stillwell.llm.batches import map_tasks
from stillwell.llm.columns import doc_id, text_or_empty

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Size limit of each worker's cache of words and their token ids. This is the only state kept between tasks.
REMEMBERED_BYTES = 8 << 20

_TRAILING_PUNCTUATION = ".,;:!?"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_size: int,
    eos_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the result into chunks of up to ``chunk_size`` tokens.

    Null or empty text produces one chunk containing only ``eos_id``. Every row produces its own chunks, including
    duplicate rows and rows with a null id. Other columns are ignored.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library file. It only needs to exist on the driver.
        word_by_word: Tokenize each distinct word once. This is several times faster, and produces the same ids if the
            tokenizer lowercases, splits on whitespace and punctuation, and discards the whitespace.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    id_width = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder = _Encoder(definition.value)
        encode = encoder.word_by_word if word_by_word else encoder.whole
        for batch in batches:
            chunks = []
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
            ):
                ids += eos_bytes
                for chunk_index, start in enumerate(
                    range(0, len(ids) // id_width, chunk_size)
                ):
                    chunk = ids[start * id_width : (start + chunk_size) * id_width]
                    chunks.append(
                        (document_id, chunk_index, start, len(chunk) // id_width, chunk)
                    )
            yield [list(column) for column in zip(*chunks, strict=True)]

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return map_tasks(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
        slice_bytes=2 << 20,
    )


@dataclass
class _WordCache:
    words: pa.Array
    ids: pa.Array


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> _WordCache:
    return _WordCache(pa.array([], pa.string()), pa.array([], pa.binary()))


class _Encoder:
    """Per-task tokenizer. Both public methods return each text's token ids as packed bytes."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = _get_word_cache(definition)

    def whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode texts using the word cache.

        Words of ASCII letters are lowercased and looked up separately from their trailing punctuation, so variants of
        a word share one cache entry.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stripped = pc.ascii_rtrim(words.dictionary, _TRAILING_PUNCTUATION)
        is_alpha = pc.ascii_is_alpha(stripped)
        base_words = pc.if_else(is_alpha, pc.ascii_lower(stripped), words.dictionary)
        suffixes = pc.if_else(
            is_alpha, pc.ascii_ltrim(words.dictionary, string.ascii_letters), ""
        )
        encoded = self._look_up(pa.concat_arrays([base_words, suffixes]))
        ids = pc.binary_join_element_wise(
            encoded[: len(base_words)], encoded[len(base_words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache = self._known
        dict_encoded = pa.concat_arrays([cache.words, words]).dictionary_encode()
        new_words = (
            dict_encoded.dictionary[len(cache.words) :]
            .view(pa.binary())
            .to_numpy(False)
            .tolist()
        )
        non_alpha_ids = self._encode_words(
            [word for word in new_words if not word.isalpha()]
        )
        new_ids = pa.array(
            [
                self._spell(word) if word.isalpha() else next(non_alpha_ids)
                for word in new_words
            ],
            pa.binary(),
        )
        ids = pa.concat_arrays([cache.ids, new_ids])
        result = ids.take(dict_encoded.indices[len(cache.words) :])
        cache.words, cache.ids = dict_encoded.dictionary, ids
        while cache.words.nbytes + cache.ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            retained_indices = np.arange(len(cache.ids) * 3 // 4)
            cache.words, cache.ids = cache.words.take(retained_indices), cache.ids.take(
                retained_indices
            )
        return result

    def _spell(self, word: bytes) -> bytes:
        """Encode a word that needs no normalization or pre-tokenization, skipping the steps that dominate runtime."""
        tokens = self._model.tokenize(word.decode())
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _encode_words(
        self, words: list[bytes], batch_size: int = 256
    ) -> Iterator[bytes]:
        for batch_start in range(0, len(words), batch_size):
            texts = [
                word.decode(errors="replace")
                for word in words[batch_start : batch_start + batch_size]
            ]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
                * ID_TYPE.itemsize
            )
            yield from (ids[start:end] for start, end in pairwise(offsets.tolist()))
