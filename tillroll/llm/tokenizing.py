"""Batch encoding of texts to token ids using a ``tokenizers`` definition file."""

import json
import os
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.arrays import Lists, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 12 << 20
_CHUNKS_PER_CALL = 256

# Byte classes. In UTF-8, non-ASCII whitespace always starts with C2, E1, E2 or E3.
_UNSURE, _BLANK, _LINE_BREAK, _LETTER, _SIGN, _BEYOND_ASCII = range(6)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = [
    _LETTER if chr(byte).isalpha() else _SIGN for byte in range(0x21, 0x7F)
]
_BYTE_CLASSES[0xC3:0xE1] = _BYTE_CLASSES[0xE4:0xF5] = _BEYOND_ASCII
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _BLANK, _LINE_BREAK


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes full texts to token ids, treating special token strings as ordinary text.

    Byte-level BPE never merges across words, so for such tokenizers texts are split at word
    boundaries and each distinct chunk is tokenized once. This is several times faster and
    produces the same ids.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunks = _supports_word_splitting(json.loads(definition))
        # Byte-level tokens are represented with one character per byte.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known, self._ids = pa.array([], pa.string()), self._encode([])

    def __call__(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_chunks:
            return self._encode(texts.to_pylist())
        data, text_offsets = Lists.of_bytes(texts)
        if not len(data):
            return Lists(np.empty(0, np.int32), text_offsets)
        chunk_offsets = _find_word_boundaries(data, text_offsets)
        cache_idx = self._numbered(
            Lists(data, chunk_offsets).to_binary().view(pa.string())
        )
        ids = self._ids.take(cache_idx)
        return Lists(
            ids.values, ids.offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _numbered(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, tokenizing and caching any new chunks first."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Keep the oldest entries, since chunks seen first tend to be the most frequent.
            retained = slice(0, len(self._known) // 4)
            self._known, self._ids = self._known[retained], self._ids.part(retained)
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_chunks = dict_array.dictionary[n_cached:]
        words = new_chunks.to_numpy(zero_copy_only=False).tolist()
        batches = [
            words[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(words), _CHUNKS_PER_CALL)
        ]
        ids = self._encode(batches, is_pretokenized=True).values
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            Lists.of_bytes(new_chunks).offsets[1:],
        )
        self._known = dict_array.dictionary
        self._ids = Lists(
            np.concatenate([self._ids.values, ids]),
            np.concatenate([self._ids.offsets, len(self._ids.values) + ends]),
        )
        return dict_array.indices.to_numpy()[n_cached:]

    def _encode(self, inputs: list, is_pretokenized: bool = False) -> Lists:
        """Encode inputs one at a time so that the library only uses the task's own core."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            encode([item], is_pretokenized=is_pretokenized)[0].ids for item in inputs
        ]
        return Lists.of_lists(pa.array(ids, pa.list_(pa.int32())))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a cached encoder shared by all tasks on a Python worker."""
    return Encoder(definition)


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether only the standard byte-level regex is used and every byte has a token."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level regex always splits, regardless of wider context."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    current = byte_classes[:-1]
    following = byte_classes[1:].copy()
    following[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        _UNSURE
    )
    is_last_space = ((current == _BLANK) | (current == _LINE_BREAK)) & (
        following >= _LETTER
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_space
    is_boundary[1:-1] |= is_last_space & (current == _LINE_BREAK) | (
        current == _LETTER
    ) & (following == _SIGN)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
