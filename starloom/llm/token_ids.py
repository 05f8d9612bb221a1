"""Token id encoding from a `tokenizers` file, with a per-worker cache of common words."""

import json
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import sizes_to_offsets

ID_BYTES = 4

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_BLANK_OR_PUNCTUATION = bytes(byte in b" \n.,!?:;" for byte in range(256))

# Latin or Cyrillic letters after an optional space. A byte-level pre-tokenizer never splits these.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4-\xc9\xd0\xd1].)++")

# A byte-level vocabulary maps visible bytes to Latin-1 and the rest to code points from U+0100 up.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CODE_POINT = [
    256 + _INVISIBLE_BYTES.index(b) if b in _INVISIBLE_BYTES else b for b in range(256)
]


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. Python
    workers reuse the broadcast value across tasks, along with the tokenizer and cache stored in it.

    A byte-level pre-tokenizer always starts a new token at the last whitespace before a word and
    at the punctuation after it. Texts are split at these boundaries, each distinct word is encoded
    once, and plain words go directly to the tokenizer's model. Other tokenizers get whole texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text("utf-8")
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": definition, "cache": {}}
        )
        config = json.loads(definition)
        self._is_byte_level = _is_standard_byte_level(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        reserved_bytes = [
            *range(ord(" ") + 1),
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), reserved_bytes)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        content = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._is_byte_level:
            is_boundary[self._token_borders(content, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded_words = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(encoded_words, pa.large_binary()).take(words.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), ids
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _token_borders(self, content: bytes, is_text_start: np.ndarray) -> np.ndarray:
        data = np.frombuffer(content, np.uint8)
        is_delimiter = np.frombuffer(content.translate(_IS_BLANK_OR_PUNCTUATION), bool)
        delimiters = np.flatnonzero(is_delimiter[1:-1]) + 1
        before_word = (
            self._starts_word[data[delimiters + 1]] & ~is_text_start[delimiters + 1]
        )
        whitespace = delimiters[(data[delimiters] <= ord(" ")) & before_word]
        after_letter = (data[delimiters - 1] | 0x20) - ord("a") < 26
        punctuation = delimiters[(data[delimiters] > ord(" ")) & after_letter]
        return np.concatenate(
            [whitespace, whitespace[data[whitespace] == ord("\n")] + 1, punctuation]
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        cache = self._per_worker.value["cache"]
        tokenizer = self._tokenizer()
        encoded_words = list(map(cache.get, words))
        tokenize_word = tokenizer.model.tokenize
        for index in [index for index, ids in enumerate(encoded_words) if ids is None]:
            word = words[index]
            if self._is_byte_level and _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id
                    for token in tokenize_word(
                        word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            else:
                ids = tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            encoded_words[index] = array("I", ids).tobytes()
            if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = encoded_words[index]
        return encoded_words

    def _tokenizer(self) -> Tokenizer:
        worker_state = self._per_worker.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
            worker_state["tokenizer"].no_truncation()
            worker_state["tokenizer"].no_padding()
        return worker_state["tokenizer"]


def _is_standard_byte_level(config: dict) -> bool:
    """Check if preprocessing is only standard byte-level splitting and added tokens like `<|end|>`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"[<\[][\w|/>\]]+", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )
