"""Encoding batches of texts with a tokenizer file, each distinct word only once where possible."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MAX_WHITESPACE_CODE_POINT = 0x3000
_PIECES_PER_TEXT = 64
_TEXTS_PER_CALL = 32
_TEXTS_PER_RESULT = 512


class TextEncoder:
    """Gives exactly the ids that the tokenizer gives for whole texts, without special tokens.

    The name of a special token inside a text is ordinary text. A byte-level tokenizer never
    merges across the space that follows a word, so for it the texts are cut there, and only unseen
    pieces are encoded. After `known_pieces` of them, about 40 bytes each, it starts afresh.
    """

    def __init__(self, definition: str, known_pieces: int = 1 << 21):
        # A task has one core, on which the library's own threads would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_pieces = known_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a few texts at a time, in order: all their ids, and where each text's ids end."""
        groups = range(0, len(texts), _TEXTS_PER_RESULT)
        if not self._by_pieces:
            yield from (
                self._encode_whole(texts.slice(at, _TEXTS_PER_RESULT)) for at in groups
            )
            return
        pieces, first_pieces = _split_at_word_boundaries(texts)
        known = self._look_up(pieces.dictionary)
        pa.default_memory_pool().release_unused()
        for at in groups:
            bounds = first_pieces[at : at + _TEXTS_PER_RESULT + 1]
            ids = known.take(pieces.indices[bounds[0] : bounds[-1]])
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[bounds[1:] - bounds[0]]

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        """The ids of each of the distinct pieces, which are all known afterwards."""
        if len(self._pieces) > self._known_pieces:
            self._forget()
        # Hashing the batch's few pieces and probing with the known ones is the cheaper way.
        matches = pc.index_in(self._pieces, distinct)
        places = np.full(len(distinct), -1)
        places[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        if len(unseen := distinct.filter(places < 0)):
            places[places < 0] = len(self._pieces) + np.arange(len(unseen))
            self._ids = pa.concat_arrays([self._ids, self._encode_pieces(unseen)])
            self._pieces = pa.concat_arrays([self._pieces, unseen])
        return self._ids.take(places)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = []

        def id_lists() -> Iterator[list[int]]:
            for at in range(0, len(texts), _TEXTS_PER_CALL):
                some = texts.slice(at, _TEXTS_PER_CALL).to_pylist()
                for encoding in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                ):
                    lengths.append(len(encoding))
                    yield encoding.ids

        return np.fromiter(chain.from_iterable(id_lists()), "<u4"), np.cumsum(lengths)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece. Pieces that would be cut apart again share a call."""
        data, offsets = _to_utf8_buffers(pieces)
        inner = offsets[1:-1]
        apart = ~_follows_word(data, inner) | (data[inner] != ord(" "))
        apart[_PIECES_PER_TEXT::_PIECES_PER_TEXT] = True
        ids, _ = self._encode_whole(
            _from_utf8_buffers(data, np.r_[0, inner[apart], len(data)])
        )
        token_starts = np.r_[0, np.cumsum(self._token_bytes[ids])]
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, offsets), ids)


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(token["special"] for token in definition["added_tokens"])
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts, none empty, and the number of pieces before each text."""
    data, offsets = _to_utf8_buffers(texts)
    is_cut = np.append(data == ord(" "), False)
    spaces = np.flatnonzero(is_cut).astype(np.int32)
    is_cut[spaces] = _follows_word(data, spaces)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return _from_utf8_buffers(data, cuts).dictionary_encode(), np.searchsorted(
        cuts, offsets
    )


def _follows_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the two bytes before each offset rule out that white space ends there."""
    ends_word = np.ones((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *lead, last = space.encode()
        ends_word[lead[-1] if lead else slice(None), last] = False
    return ends_word[
        data.take(offsets - 2, mode="clip"), data.take(offsets - 1, mode="clip")
    ]


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all texts end to end, and the offsets of their borders, without a copy."""
    texts = texts.cast(pa.string())
    _, borders, content = texts.buffers()
    offsets = np.frombuffer(borders, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    borders = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, borders, pa.py_buffer(data))
