"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text exactly if every two neighbours are *compatible*: encoding those two
alone gives them back (Berglund and van der Merwe, 2023). So each prefix of a text has just one possible last token.
An automaton lists the tokens that are suffixes of the prefix, and the one that is compatible with the last token of
what precedes it is stored. Reading these back from the end gives the ids, in time linear in the text.
"""

import json
import math
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from patentloom.llm.batches import to_list_array
from patentloom.llm.columns import text_or_empty
from patentloom.llm.settings import configure_corpus_session

#: How byte-level tokenizers cut a text into the pieces that are encoded one by one.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_CACHED_PAIRS = 1 << 17
_MAX_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 130


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE tokenizer.

    ``spellings`` has the bytes of each id, and ``ranks`` the rank of each pair of ids that merges. ``origins`` has,
    for each token that a text can produce, the rank and the two parts of the merge that makes it; a single byte has
    rank -1. ``added`` has the ids of strings that are never split, such as the end-of-text marker.
    ``unknown_letters`` are the letters and digits too new for the tokenizer, which cuts them off like punctuation.
    """

    spellings: list[bytes]
    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    added: dict[str, int]
    unknown_letters: frozenset[str]

    def compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge of a rank below ``until`` reaches across the boundary between two tokens.

        Their merges are undone, latest first. Of two merges with one rank, the one further left happens first.
        """
        while self.ranks.get((left, right), math.inf) >= until:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, until = left_end, left_rank
            elif right_rank >= 0:
                right, until = right_start, right_rank + 1
            else:
                return True
        return False


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Read a ``tokenizer.json`` file. One that is not plain byte-level BPE is an error."""
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(file):
        raise ValueError(f"{path} does not hold a plain byte-level BPE tokenizer")
    ids = file["model"]["vocab"]
    byte_of = _byte_alphabet()
    added = {token["content"]: token["id"] for token in file["added_tokens"]}
    spellings = [b""] * (1 + max((ids | added).values()))
    for name, token in (ids | added).items():
        spellings[token] = (
            name.encode() if name in added else bytes(map(byte_of.get, name))
        )

    single_bytes = {ids[letter]: (-1, -1, -1) for letter in byte_of}
    vocabulary = Vocabulary(spellings, {}, single_bytes, added, _unknown_letters())
    for rank, merge in enumerate(file["model"]["merges"]):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        left, right = ids[first], ids[second]
        if (
            left in vocabulary.origins
            and right in vocabulary.origins
            and vocabulary.compatible(left, right, rank)
        ):
            vocabulary.ranks[left, right] = rank
            vocabulary.origins[ids[first + second]] = rank, left, right
    return vocabulary


def _is_plain_byte_level(file: dict) -> bool:
    model = file["model"]
    splitter = file.get("pre_tokenizer") or {}
    options = [
        file.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in file["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and not any(options)
    )


def _byte_alphabet() -> dict[str, int]:
    """The file writes a visible Latin-1 byte as itself, and the others as the characters from U+0100 on."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + at): byte for at, byte in enumerate(hidden)
    }


def _unknown_letters() -> frozenset[str]:
    """Where the Unicode tables of the ``regex`` package are ahead of those that define the tokenizer format."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    recent = [
        letter
        for letter in regex.findall(r"[\p{L}\p{N}]", characters)
        if not letter.isalnum()
    ]
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(letter for letter in recent if len(split(f"{letter}!")) == 1)


class _PieceCache(dict):
    """The packed ids of any piece, worked out when first asked for. It starts afresh when it has grown too large."""

    def __init__(self, vocabulary: Vocabulary):
        self._n_bytes = 0
        self._lengths = [len(spelling) for spelling in vocabulary.spellings]
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(vocabulary.compatible)
        self._suffixes = ahocorasick.Automaton()
        for token in vocabulary.origins:
            self._suffixes.add_word(
                vocabulary.spellings[token].decode("latin-1"), token
            )
        self._suffixes.make_automaton()

    def __missing__(self, piece: str) -> bytes:
        if self._n_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        last_tokens = self._last_tokens(piece.encode())
        ids = array("i")
        end = len(last_tokens) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= self._lengths[ids[-1]]
        packed = self[piece] = ids[::-1].tobytes()
        self._n_bytes += _BYTES_PER_ENTRY + len(piece) + len(packed)
        return packed

    def _last_tokens(self, piece: bytes) -> list[int]:
        """The last token of each prefix's encoding."""
        lengths = self._lengths
        compatible = self._compatible
        last_tokens = []
        for end, token in self._suffixes.iter(piece.decode("latin-1")):
            if end == len(last_tokens):
                before = end - lengths[token]
                if before < 0 or compatible(last_tokens[before], token):
                    last_tokens.append(token)
        return last_tokens


class Encoder:
    """Encodes texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = {
            name: array("i", [token]).tobytes()
            for name, token in vocabulary.added.items()
        }
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added_token = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        self._unknown_letters = vocabulary.unknown_letters
        self._encodings = _PieceCache(vocabulary)

    def encode(self, text: str) -> np.ndarray:
        packed = []
        for part in self._added_token.split(text, concurrent=False):
            if part in self._added:
                packed.append(self._added[part])
            else:
                packed.extend(map(self._encodings.__getitem__, self._pieces(part)))
        return np.frombuffer(b"".join(packed), np.int32)

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or self._unknown_letters.isdisjoint(text):
            return self._piece.findall(text, concurrent=False)
        masked = "".join(
            "!" if character in self._unknown_letters else character
            for character in text
        )
        bounds = accumulate(map(len, self._piece.findall(masked)), initial=0)
        return [text[start:stop] for start, stop in pairwise(bounds)]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add the token ids of each whole text as ``ids_col``, without a shuffle.

    Nothing is added, padded or cut off. The string of an added token gives that token's id. A null or empty text has no
    ids, and repeated rows get the same ids. Texts may be of any length, other columns pass through unless an output
    replaces them, and an empty table stays empty.
    """
    configure_corpus_session(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield to_list_array(
                [encoder.encode(text) for text in texts.to_pylist()], np.int32
            )

    return docs.withColumn(ids_col, encode(text_or_empty(text_col)))


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add the text that each list of ids spells as ``text_col``.

    Null and unknown ids spell nothing, a null list is the empty text, and bytes that are not UTF-8 become U+FFFD.
    Repeated rows get the same text. Lists may be of any length, other columns pass through unless ``text_col`` replaces
    one, and an empty table stays empty.
    """
    configure_corpus_session(docs.sparkSession)
    spellings = pa.array([*vocabulary.spellings, b""], pa.binary())
    unknown = len(vocabulary.spellings)

    @arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ids = lists.values.fill_null(unknown).to_numpy()
        tokens = spellings.take(np.minimum(ids.view(np.uint32), unknown))
        spelled = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in spelled.to_pylist()], pa.string()
        )

    return docs.withColumn(
        text_col, decode(coalesce(col(ids_col).try_cast("array<int>"), F.array()))
    )
