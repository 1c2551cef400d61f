"""Byte-pair encoding (BPE) using backtracking instead of applying merges in order.

A token sequence matches the standard BPE output if and only if every adjacent pair is compatible:
encoding their concatenated text returns the same two tokens. Each word is therefore encoded by
greedily taking the longest token compatible with the previous one, and backtracking at a dead end.
Each position is entered at most once, so the running time is linear in the word length.
"""

import json
import math
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from floorwatch.llm.kernels.arrays import to_list_array, sizes_to_offsets, pack_bytes

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
BYTE_TO_SYMBOL = "".join(
    chr(byte if byte in PRINTABLE_BYTES else 0x100 + NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
# Visible characters through Latin Extended-A, and normalizers that only lowercase that range.
LATIN_PATTERN = re.compile(r"[\x21-\x7e\xa1-\u017f]+")
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Added to the code point of a word's last symbol so that end-of-word tokens match only there.
WORD_END_SHIFT = 0x200
MAX_CACHE_ENTRIES = 400_000
NO_TOKEN = -1


class BoundedCache(dict):
    """A cache that computes missing entries on demand and clears itself when full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def mark_word_end(word: str) -> str:
    """Return the word with its last symbol shifted to the end-of-word form."""
    return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)


def is_valid_token_pair(left: int, right: int, ranks: dict, origins: dict) -> bool:
    """Return True if no merge crosses the token boundary before both tokens are fully merged.

    `ranks` maps each merge pair to its rank; `origins` maps each merged token to (rank, left,
    right). The tokens' merges are undone in reverse order, checking the boundary pair at each step.
    """
    rank_limit = math.inf
    no_merge = (-1, NO_TOKEN, NO_TOKEN)
    while ranks.get((left, right), math.inf) >= rank_limit:
        left_rank, _, left_tail = origins.get(left, no_merge)
        right_rank, right_head, _ = origins.get(right, no_merge)
        if left_rank > right_rank:
            rank_limit, left = left_rank, left_tail
        elif right_rank >= 0:
            # Merges of equal rank are applied left to right.
            rank_limit, right = right_rank + 1, right_head
        else:
            return True
    return False


class PreTokenizer:
    """Splits texts into chunks on whitespace, and chunks into words of byte-level symbols.

    Word splitting is delegated to `tokenizers`, whose Unicode tables differ from Python's. They
    agree on Latin script, so those chunks use a much faster Python path for recognized settings.
    """

    def __init__(self, settings: str):
        tokenizer = Tokenizer.from_str(settings)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._latin_words = _latin_word_finder(json.loads(settings))
        keeps_spaces = self._pre_tokenize(self._normalise(" "))
        self.chunks = (
            re.compile(rb"\s*+\S+|\s+").findall if keeps_spaces else bytes.split
        )

    def words(self, chunk: str) -> list[str]:
        """Split a chunk that contains no special tokens into normalized words."""
        if self._latin_words and LATIN_PATTERN.fullmatch(chunk):
            words = self._latin_words(chunk.lower())
            if chunk.isascii():
                return words
            return [
                word.encode().decode("latin-1").translate(BYTE_TO_SYMBOL)
                for word in words
            ]
        return [word for word, _ in self._pre_tokenize(self._normalise(chunk))]


class Encoder:
    """Encodes texts as token ids using a single BPE vocabulary."""

    def __init__(
        self, spellings: dict[int, str], ranks: dict, origins: dict, settings: str
    ):
        config = json.loads(settings)
        self._splitter = PreTokenizer(settings)
        self._mark = mark_word_end if config["model"]["end_of_word_suffix"] else str
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        by_length = sorted(self._specials, key=len, reverse=True)
        self._cut_specials = re.compile(
            f"({'|'.join(map(re.escape, by_length)) or '(?!)'})"
        ).split

        # Scan words in reverse so that each match is reported at the start of its token.
        self._matcher = ahocorasick.Automaton()
        for token, token_text in spellings.items():
            self._matcher.add_word(token_text[::-1], token)
        self._matcher.make_automaton()
        self._sizes = [
            len(spellings.get(token, "")) for token in range(max(spellings) + 1)
        ]
        self._shorter = BoundedCache(
            lambda token: self._longest_prefix(spellings[token][:-1])
        )
        self._compatible = BoundedCache(
            lambda pair: is_valid_token_pair(*pair, ranks, origins)
        )
        self._word_ids, self._chunk_ids = BoundedCache(self._encode_word), BoundedCache(
            self._encode_chunk
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        get_ids = self._chunk_ids.__getitem__
        split_chunks = self._splitter.chunks
        encoded = [
            b"".join(map(get_ids, split_chunks(text))) for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(
            ids, sizes_to_offsets([len(buffer) // ids.itemsize for buffer in encoded])
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        encoded = []
        for part in self._cut_specials(chunk.decode(errors="replace")):
            if part in self._specials:
                encoded.append(array("i", [self._specials[part]]).tobytes())
            else:
                encoded += map(self._word_ids.__getitem__, self._splitter.words(part))
        return b"".join(encoded)

    def _longest_matches(self, word: str) -> dict[int, int]:
        """Return the longest token starting at each position, indexed from the end of the word."""
        # The automaton yields longer matches first; reverse them so the dict keeps the longest.
        return dict(reversed([*self._matcher.iter(word[::-1])]))

    def _longest_prefix(self, word: str) -> int:
        return self._longest_matches(word).get(len(word) - 1, NO_TOKEN)

    def _encode_word(self, word: str) -> bytes:
        longest_matches = self._longest_matches(self._mark(word))
        token_lengths = self._sizes
        compatible = self._compatible
        tokens = []
        dead_ends = set()
        remaining = len(word)
        token = longest_matches[remaining - 1]
        while remaining:
            next_remaining = remaining - token_lengths[token]
            if next_remaining not in dead_ends and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                remaining = next_remaining
                token = longest_matches.get(next_remaining - 1)
            elif (token := self._shorter[token]) == NO_TOKEN:
                dead_ends.add(remaining)
                token = tokens.pop()
                remaining += token_lengths[token]
        return array("i", tokens).tobytes()


def decode_ids(
    ids: pa.ListArray, data: np.ndarray, offsets: np.ndarray, separator: bytes
) -> pa.BinaryArray:
    """Decode each list of ids and join its tokens; token `i` is `data[offsets[i]:offsets[i + 1]]`.

    Null and out-of-range ids are skipped, and a null list is treated as empty.
    """
    flat_ids = ids.flatten().fill_null(NO_TOKEN).to_numpy()
    valid_idx = np.flatnonzero((flat_ids >= 0) & (flat_ids < len(offsets) - 1))
    bounds = np.searchsorted(
        valid_idx, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    )
    return pc.binary_join(
        to_list_array(pack_bytes(data, offsets).take(flat_ids[valid_idx]), bounds),
        separator,
    )


def _latin_word_finder(settings: dict) -> Callable[[str], list[str]] | None:
    """Return the word regex's `findall` if the tokenizer only lowercases and extracts matches."""
    match settings["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (settings["normalizer"] or {}).get("normalizers") == LOWERCASE_NORMALIZERS:
            return regex.compile(pattern).findall
    return None
