"""Byte-level BPE tokenization of whole documents using the `tokenizers` library."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from whirlgauge.llm.batches import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    iter_text_chunks,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

MAX_FILE_BYTES = 64 << 20
MAX_CACHE_BYTES = 8 << 20
_CHUNK_BYTES = 4 << 20
_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, with its vocabulary size and end-of-document token id."""

    shared: Broadcast
    size: int
    end_id: int

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the batches in chunks, yielding (chunk, concatenated token ids, document bounds in those ids)."""
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(worker_state["definition"])
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, bounds = worker_state["encoder"].encode(chunk["text"])
            yield chunk, np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(
                len(bounds)
            )


def load_vocabulary(
    spark: SparkSession, path: str | None = None, end_id: int = END_OF_DOCUMENT_ID
) -> Vocabulary:
    """Load and broadcast a tokenizer file, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} has more than {MAX_FILE_BYTES} bytes")
    definition = file.read_text(encoding="utf-8")
    if not _can_split_on_whitespace(json.loads(definition)):
        raise ValueError(f"{file} is not a plain byte-level tokenizer")
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    return Vocabulary(
        spark.sparkContext.broadcast({"definition": definition}), size, end_id
    )


def _can_split_on_whitespace(config: dict) -> bool:
    """Check that tokens reproduce the input bytes exactly and never extend from a visible character into whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )


class _CachingEncoder:
    """Produces the same ids as the tokenizer, but caches them per word (including leading whitespace).

    Most words in a text have been seen before, and an Arrow lookup is many times faster than tokenizing them again.
    """

    def __init__(self, definition: str):
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        vocab = self.tokenizer.get_vocab()
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        word_bounds = _find_word_boundaries(data, offsets)
        words = pc.dictionary_encode(
            pa.concat_arrays([self.known_words, binary_array(data, word_bounds)])
        )
        n_cached = len(self.known_words)
        ids_by_word = pa.concat_arrays(
            [self.known_ids, self._ask(words.dictionary[n_cached:])]
        )
        # Frequent words tend to appear early, so a full cache rejects new entries instead of evicting old ones.
        n_retained = (
            np.searchsorted(
                flatten_bytes(words.dictionary)[1], MAX_CACHE_BYTES, "right"
            )
            - 1
        )
        self.known_words, self.known_ids = (
            words.dictionary[:n_retained],
            ids_by_word[:n_retained],
        )
        ids = ids_by_word.take(words.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, offsets)
        ].astype(np.int64)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize each word. Adjacent words are passed as one text wherever the tokenizer would split them anyway."""
        data, offsets = flatten_bytes(words)
        needs_split = ~np.isin(offsets, _find_word_boundaries(data, offsets[:0]))
        needs_split[::_WORDS_PER_TEXT] = True
        texts = binary_array(data, offsets[needs_split]).cast(pa.string()).to_pylist()
        id_chunks = [np.zeros(0, np.uint32)]
        for text_batch in batched(texts, _TEXTS_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            id_chunks += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        ids = np.concatenate(id_chunks)
        return list_array(
            ids, np.searchsorted(sizes_to_bounds(self.token_bytes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    These are the text boundaries, plus every space or line feed that follows a visible ASCII character or a character
    in the range U+00C0 to U+07FF.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
