"""Pre-tokenization: splitting texts into spans whose boundaries BPE merges never cross."""

import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from letterlake.llm.batches import to_binary_array, flatten_bytes

# The standard split pattern for byte-level BPE vocabularies. `PreTokenizer` is a vectorized implementation of it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Classify each code point using the tokenizers library, since other regex engines use other Unicode versions."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, char_class in {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}.items():
        kinds[
            _code_points(
                normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
                    characters
                )
            )
        ] = kind
    return kinds


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text by `SPLIT_PATTERN`. Special tokens stay intact, and the text on each side is split independently."""

    kinds: np.ndarray
    special_strings: tuple[bytes, ...] = ()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, along with each text's offsets into that array."""
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[[offset for span in special_spans for offset in span]] = True

        is_start = self._run_starts(data, is_boundary)
        for start, end in (match.span() for match in CONTRACTION_PATTERN.finditer(raw)):
            if is_start[start] and not (is_boundary[start + 1] or is_boundary[end - 1]):
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        pretoken_offsets = np.flatnonzero(is_start)
        return to_binary_array(data, pretoken_offsets), np.searchsorted(
            pretoken_offsets, offsets
        )

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present = sorted(
            (special for special in self.special_strings if special in raw),
            key=len,
            reverse=True,
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        return [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in pattern.finditer(raw, start, end)
        ]

    def _run_starts(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Mark the start of each character-class run. The last whitespace before a token splits off; a space joins it."""
        kinds = self.kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        utf8_bytes = data[non_ascii]
        kinds[non_ascii] = self.kinds[_code_points(utf8_bytes.tobytes().decode())][
            np.cumsum(utf8_bytes >= 0xC0) - 1
        ]

        is_start = is_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]
        after_space = (
            np.flatnonzero(
                (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~is_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_start[last_space] = True
        is_start[after_space[data[last_space] == ord(" ")]] = False
        return is_start
