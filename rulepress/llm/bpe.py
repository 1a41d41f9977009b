"""Batched byte-pair encoding (BPE), as defined by a ``tokenizer.json`` file.

Texts are split at boundaries no token can cross, and each distinct chunk is encoded once per batch.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rulepress.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    ranges,
)

# Larger batches have proportionally fewer distinct chunks to encode.
ENCODING_BATCH_BYTES = 8 << 20

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xfe"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
)

_SPACE, _LETTER, _MARK, _IN_WIDE_SPACE = range(1, 5)
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_MAX_SYMBOLS_IN_MATRIX = 48
_PROBE_TEXT = "  It's 12.5,  Été  naïve.\n\n Up, down...\nand\r\n é ΟΔΟΣ "

WordEncoder = Callable[[pa.Array], pa.ListArray]


def get_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class BytePairModel:
    """A byte-level BPE tokenizer. The tokenizer file is read once, on the driver.

    Ids and decoded texts match the ``tokenizers`` library without added special tokens, truncation
    or padding. That library's normalizer and pre-tokenizer handle everything except plain words.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or decoder not in _DECODERS
        ):
            raise ValueError(f"{path} does not define a plain byte-level BPE tokenizer")
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._plain_form = b"".join(self._split(" A"))
        self._byte_kinds = _byte_kinds("".join(self._specials))

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = [
            chr(code) for code in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)

        decode_token, self._joiner = _DECODERS[decoder]
        tokens = {
            token_id: decode_token(token) for token, token_id in vocabulary.items()
        }
        tokens |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

        expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != expected:
            raise ValueError(f"the tokens of {path} cross white space or punctuation")

    def encode(
        self, texts: pa.Array, encode_words: WordEncoder | None = None
    ) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids. A null text produces an empty list.

        Words are encoded with ``encode_words``, which defaults to :meth:`merge`.
        """
        chunks, offsets = self._chunks(texts)
        words = self._words(chunks.dictionary)
        distinct = words.values.dictionary_encode()
        word_ids = (encode_words or self.merge)(distinct.dictionary)
        chunk_ids = _concat_lists(word_ids.take(distinct.indices), words.offsets)
        return _concat_lists(chunk_ids.take(chunks.indices), offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, skipping unknown ids and treating null as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        n_known = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
        texts = pc.binary_join(
            to_list_array(tokens.drop_null(), n_known[offsets]), self._joiner
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def count_words(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the distinct pre-tokenized words (before BPE merges) and their counts."""
        chunks, _ = self._chunks(texts)
        words = self._words(chunks.dictionary)
        distinct = words.values.dictionary_encode()
        weights = np.repeat(
            np.bincount(chunks.indices.to_numpy()), words.value_lengths()
        )
        return distinct.dictionary, np.bincount(
            distinct.indices.to_numpy(), weights
        ).astype(int)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by applying its leftmost lowest-rank merge until none applies."""
        data, offsets = get_bytes_and_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]

        for i in np.flatnonzero(data[starts] == SPECIAL_TOKEN_MARKER[0]):
            symbols[starts[i]] = self._specials[words[i].as_py()[1:].decode()]
            lengths[i] = 1
        long_word_indices = np.flatnonzero(lengths > _MAX_SYMBOLS_IN_MATRIX)
        self._merge_short_words(symbols, starts, lengths)
        for i in long_word_indices:
            ids = self._merge_long_word(symbols[offsets[i] : offsets[i + 1]].tolist())
            symbols[starts[i] : starts[i] + len(ids)], lengths[i] = ids, len(ids)
        return to_list_array(
            symbols[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self._tokens)

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded chunks and return them with per-text offsets.

        A chunk starts at a run of whitespace, at punctuation after a letter, or at a letter after
        a single line feed.
        """
        data, offsets = get_bytes_and_offsets(texts)
        kinds = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        is_space = kinds == _SPACE
        is_letter = kinds == _LETTER
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
            (kinds[1:] == _MARK) & is_letter[:-1]
        )
        is_boundary[2:] &= kinds[:-1] != _IN_WIDE_SPACE
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _split(self, chunk: str) -> list[bytes]:
        words = []
        for i, text in enumerate(self._special_pattern.split(chunk)):
            if i % 2:
                words.append(SPECIAL_TOKEN_MARKER + text.encode())
                continue
            normalized = (
                self._normalizer.normalize_str(text) if self._normalizer else text
            )
            words += (
                _token_to_bytes(word)
                for word, _ in self._splitter.pre_tokenize_str(normalized)
            )
        return words

    def _words(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Normalize and pre-tokenize each chunk into a list of words."""
        chunks = chunks.view(pa.string())
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        if b" " not in self._plain_form:
            plain_words = pc.ascii_ltrim(plain_words, " ")
        if self._plain_form.islower():
            plain_words = pc.utf8_lower(plain_words)
        split_chunks = map(self._split, chunks.filter(~is_plain).to_pylist())
        return merge_by_mask(
            is_plain,
            to_list_array(
                plain_words.view(pa.binary()), np.arange(len(plain_words) + 1)
            ),
            pa.array(split_chunks, pa.list_(pa.binary())),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges to short words in place.

        Words of equal length form a matrix, and each merge moves a word to the next shorter one.
        """
        max_len = min(lengths.max(initial=0), _MAX_SYMBOLS_IN_MATRIX)
        word_indices = np.empty(0, np.int64)
        # The last column is a -1 sentinel that never merges and neighbours both ends of a word.
        matrix = np.empty((0, max_len + 1), np.int32)
        ranks = np.empty((0, max_len + 1), np.uint32)
        for n in range(max_len, 0, -1):
            new_indices = np.flatnonzero(lengths == n)
            new_rows = np.full((len(new_indices), n + 1), -1, np.int32)
            new_rows[:, :n] = symbols[starts[new_indices, None] + np.arange(n)]
            word_indices = np.append(word_indices, new_indices)
            matrix = np.vstack([matrix, new_rows])
            ranks = np.vstack(
                [ranks, self._ranks(new_rows, np.roll(new_rows, -1, axis=1))]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks >= len(self._pairs)
            symbols[starts[word_indices[done], None] + np.arange(n)] = matrix[done, :n]
            lengths[word_indices[done]] = n

            keep_mask = ~done[:, None] & (np.arange(n + 1) != pos[:, None])
            matrix = matrix[keep_mask].reshape(-1, n)
            ranks = ranks[keep_mask].reshape(-1, n)
            word_indices = word_indices[~done]
            pos = pos[~done]
            merged = self._merged_ids[min_ranks[~done]]
            rows = np.arange(len(pos))
            matrix[rows, pos] = merged
            ranks[rows, pos] = self._ranks(merged, matrix[rows, pos + 1])
            ranks[rows, pos - 1] = self._ranks(matrix[rows, pos - 1], merged)

    def _merge_long_word(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one word in ``O(n log n)`` using a heap and a linked list."""
        n = len(ids)
        ids.append(-1)
        prev_pos = [n, *range(n)]
        next_pos = [*range(1, n + 1), 0]

        def get_rank(pos: int) -> int | None:
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        heap = sorted(
            (rank, pos) for pos in range(n) if (rank := get_rank(pos)) is not None
        )
        while heap:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) != min_rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged_ids[min_rank]), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in ids if token >= 0]


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _byte_kinds(special_token_chars: str) -> bytes:
    kinds = np.zeros(256, np.uint8)
    kinds[list(string.whitespace.encode())] = _SPACE
    kinds[list(string.ascii_letters.encode())] = _LETTER
    kinds[
        [ord(char) for char in string.punctuation if char not in special_token_chars]
    ] = _MARK
    # In UTF-8, all non-ASCII whitespace has one of these as its second-to-last byte.
    kinds[[0x80, 0x81, 0x9A, 0xC2]] = _IN_WIDE_SPACE
    return kinds.tobytes()


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


# Maps each decoder type to its token-to-bytes function and token separator.
_DECODERS = {None: (str.encode, b" "), "ByteLevel": (_token_to_bytes, b"")}


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
