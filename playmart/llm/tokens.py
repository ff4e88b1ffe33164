"""Encode texts as byte-level BPE token ids and decode them back."""

from __future__ import annotations

import os
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.words import to_list_array, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MOST_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_RUN = 128
# Leading bytes of whitespace in UTF-8: ASCII controls and space, U+0085, U+00A0, U+1680, U+20xx, U+3000.
_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class BroadcastEncoder:
    """Provides tasks with an encoder for a `tokenizers` file, loaded from `$TOKENIZER_DIR` by default.

    The file has a fixed size and is broadcast. Each worker builds its encoder once and reuses it across tasks.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        self.special_strings = CachingEncoder(definition).special_strings
        self._kept = spark.sparkContext.broadcast({"definition": definition})

    @property
    def value(self) -> CachingEncoder:
        worker_state = self._kept.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"]


class CachingEncoder:
    """Produces exactly the tokenizer's ids, using a size-bounded cache to avoid tokenizing words again.

    Texts are split into words at boundaries no token can cross: before a space or newline followed by a visible
    character, and between a letter and a period or comma.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if self.tokenizer.normalizer or not is_supported:
            raise ValueError(
                "the vocabulary must be a byte-level BPE that leaves texts unchanged"
            )
        if set(" \n.,") & set("".join(self.special_strings)):
            raise ValueError("special tokens must be single words")
        self._forget()

    @cached_property
    def size(self) -> int:
        """The vocabulary size. Ids from this value upward are unused."""
        return self.tokenizer.get_vocab_size()

    @property
    def special_strings(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. `texts` must not contain nulls."""
        words, word_offsets = self._cut(texts)
        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the output of `encode` into texts. The ids between two offsets must form complete characters."""
        return pc.binary_join(
            to_list_array(offsets, self._spellings.take(ids)), b""
        ).cast(pa.string())

    @cached_property
    def _begins_word(self) -> np.ndarray:
        table = np.ones(256, bool)
        table[_SPACE_LEADS + [token.encode()[0] for token in self.special_strings]] = (
            False
        )
        return table

    @cached_property
    def _spellings(self) -> pa.Array:
        """The raw bytes of each token, indexed by token id.

        The vocabulary represents a byte as the corresponding Latin-1 character or, if that is not visible, as the
        next unused code point from U+0100.
        """
        alphabet = sorted(ByteLevel.alphabet())
        char_to_byte = dict(
            zip(
                alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
            )
        )
        specials = set(self.special_strings)
        tokens = map(self.tokenizer.id_to_token, range(self.size))
        return pa.array(
            [
                (
                    token.encode()
                    if token in specials
                    else bytes(map(char_to_byte.get, token))
                )
                for token in tokens
            ]
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return pc.binary_length(self._spellings).to_numpy()

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        space_positions = np.flatnonzero(
            (byte_values[:-1] == ord(" ")) | (byte_values[:-1] == ord("\n"))
        )
        is_boundary[space_positions] = self._begins_word[
            byte_values[space_positions + 1]
        ]
        # Ignore the lookahead from a text's last byte, since the following byte belongs to the next text.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        before_punctuation = np.flatnonzero(
            (byte_values[1:] == ord(".")) | (byte_values[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[
            byte_values[before_punctuation]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, text_offsets)

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch's words so that the hash table is built on the smaller side.
        matches = pc.index_in(self._known, unique_words)
        cached_ids = self._ids.filter(matches.is_valid())
        indices = np.full(len(unique_words), -1)
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        uncached_words = unique_words.filter(indices < 0)
        indices[indices < 0] = len(cached_ids) + np.arange(len(uncached_words))
        new_ids = self._tokenized(uncached_words)
        self._remember(uncached_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in chunks for speed, then split the ids by word using byte offsets."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(
            self.tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        chunks = (
            words[start : start + _WORDS_PER_RUN]
            for start in range(0, len(words), _WORDS_PER_RUN)
        )
        # A tokenizer result is many times the size of its ids, so only one is held in memory at a time.
        encoded = (
            encode([chunk.to_numpy(zero_copy_only=False).tolist()])[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Append to the cache in place, or clear it if full. Growing by copying would use several times the limit."""
        if sum(array.nbytes for array in (self._known, self._ids, words, ids)) > min(
            self._room, _MOST_REMEMBERED_BYTES
        ):
            self._forget()
            return
        word_bytes = pc.binary_join(
            to_list_array(np.array([0, len(words)]), words), ""
        )[0].as_buffer()
        offsets, data = self._word_store.extend(
            pc.binary_length(words).to_numpy(), np.frombuffer(word_bytes, np.uint8)
        )
        self._known = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        self._ids = to_list_array(
            *self._id_store.extend(
                ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
            )
        )

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
        self._room = _MOST_REMEMBERED_BYTES
        self._word_store, self._id_store = _ListBuffer(
            self._room, np.uint8
        ), _ListBuffer(self._room, np.int32)


class _ListBuffer:
    """A preallocated buffer for lists of numbers. Only the filled portion uses physical memory."""

    def __init__(self, max_bytes: int, dtype: type):
        self._values = np.empty(max_bytes // np.dtype(dtype).itemsize, dtype)
        self._offsets = np.zeros(max_bytes // np.dtype(np.int32).itemsize + 1, np.int32)
        self._count = 0

    def extend(
        self, lengths: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append lists given as flattened values, and return views of the offsets and values of all stored lists."""
        start = self._offsets[self._count]
        offsets = self._offsets[: self._count + len(lengths) + 1]
        offsets[self._count :] = start + lengths_to_offsets(lengths)
        self._values[start : offsets[-1]] = values
        self._count += len(lengths)
        return offsets, self._values[: offsets[-1]]
