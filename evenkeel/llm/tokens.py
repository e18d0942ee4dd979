"""Batch tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer never merges a word with the space or punctuation that follows it, so a text can
be split there and its parts encoded independently. Most parts in a batch are duplicates, and most of the rest
are bare words, which need only the BPE merges and can skip costly pre-tokenization. The token ids are identical.
"""

import itertools
import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BARE_WORD_PATTERN = r"\A ?\pL+\z"
_GAPS, _MARKS = " \n", '!"#$%&()*+,-./:;=?@'
# This byte never occurs in valid UTF-8, so no BPE merge crosses it.
_SEPARATOR_BYTE = 0xFF
_WORDS_PER_TEXT = 32
_PARTS_PER_CALL = 1024


def _build_split_table() -> np.ndarray:
    """Build a lookup table, indexed by (previous byte, next byte), of whether a text can be split between them."""
    table = np.zeros((256, 256), bool)
    table[:, list(_GAPS.encode())] = True
    whitespace = filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
    table[[space.encode()[-1] for space in whitespace]] = False
    table[np.ix_(list(string.ascii_letters.encode()), list(_MARKS.encode()))] = True
    return table


def _build_byte_to_unicode() -> np.ndarray:
    """Map each byte to its vocabulary character: itself if printable, else the next unused code point from U+0100."""
    substitutes = itertools.count(0x100)
    printable = {byte for byte in range(0x21, 0x100) if chr(byte).isprintable()}
    return np.array(
        [byte if byte in printable else next(substitutes) for byte in range(0x100)],
        "<u2",
    )


class WordwiseEncoder:
    """A byte-level BPE encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        """Initialize the encoder from the contents of a ``tokenizer.json`` file."""
        config = json.loads(tokenizer_json)
        if not _supports_wordwise_encoding(config):
            raise ValueError(
                "only a plain byte-level tokenizer can be applied word by word"
            )
        # Spark allocates one core per task, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Disable the cache: inputs are already deduplicated, and it would outlive the task in a reused worker.
        self.tokenizer.model._resize_cache(0)
        self.merges_alone = Tokenizer(self.tokenizer.model)
        self.may_cut = _build_split_table()
        self.spellings = _build_byte_to_unicode()
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self.token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, and the offsets delimiting each text's ids."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        split_offsets = self._cuts(data, text_offsets)
        parts = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )

        dict_encoded = parts.dictionary_encode()
        is_bare = pc.match_substring_regex(
            dict_encoded.dictionary, BARE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        bare_words = dict_encoded.dictionary.filter(is_bare)
        other_parts = dict_encoded.dictionary.filter(~is_bare)
        ids_lookup = pa.concat_arrays(
            [self._merge(bare_words), self._tokenize(other_parts)]
        )
        lookup_indices = (
            np.where(is_bare, np.cumsum(is_bare), len(bare_words) + np.cumsum(~is_bare))
            - 1
        )
        part_ids = ids_lookup.take(lookup_indices[dict_encoded.indices.to_numpy()])
        return (
            part_ids.values.to_numpy(),
            part_ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[:-1] <= ord(max(_MARKS)))
        splits_before = candidates[self.may_cut[data[candidates - 1], data[candidates]]]
        # A newline between a word and a visible ASCII character is always its own token.
        newlines = splits_before[data[splits_before] == ord("\n")]
        splits_after = newlines[data[newlines + 1].view(np.int8) > ord(" ")] + 1
        is_split = np.zeros(len(data) + 1, bool)
        is_split[splits_before] = is_split[splits_after] = is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _merge(self, words: pa.Array) -> pa.LargeListArray:
        """Encode bare words with BPE merges only, batching ``_WORDS_PER_TEXT`` words per separator-delimited string."""
        data, offsets = _get_bytes_and_offsets(words)
        mapped_text = (
            self.spellings[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_TEXT].tolist()
        texts = [
            mapped_text[start:stop]
            for start, stop in itertools.pairwise([*starts, len(mapped_text)])
        ]
        ids = _encode_to_flat_ids(self.merges_alone, texts)
        return self._by_part(
            words, ids[ids != self.tokenizer.token_to_id(chr(_SEPARATOR_BYTE))]
        )

    def _tokenize(self, parts: pa.Array) -> pa.LargeListArray:
        return self._by_part(
            parts, _encode_to_flat_ids(self.tokenizer, parts.to_pylist())
        )

    def _by_part(self, parts: pa.Array, ids: np.ndarray) -> pa.LargeListArray:
        id_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            _get_bytes_and_offsets(parts)[1],
            side="right",
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def _supports_wordwise_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and [token for token in model["vocab"] if chr(_SEPARATOR_BYTE) in token]
        == [chr(_SEPARATOR_BYTE)]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_GAPS + _MARKS)
            for token in config["added_tokens"]
        )
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _encode_to_flat_ids(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    batches = itertools.batched(texts, _PARTS_PER_CALL)
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return np.fromiter(
        itertools.chain.from_iterable(
            encoding.ids for encodings in encoded_batches for encoding in encodings
        ),
        "<u4",
    )
