"""Byte-level BPE vocabularies, loaded from rank files or tokenizer files into arrays that are shipped to tasks."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

# Sentinels: the id of a position with no token, and the rank of a pair that cannot be merged.
NO_TOKEN = 2**24 - 1
NO_RANK = 2**24

# Keep the load factor of the pair hash table low so that few lookups need a second probe.
SLOTS_PER_PAIR = 4
EMPTY_SLOT = -1


def pair_key(left, right):
    """Pack a pair of token ids into one integer key. Accepts scalars or arrays."""
    return left << 24 | right


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id and the ranked merges.

    `pair_keys` and `pair_ranks` form a hash table with linear probing, and `merged_ids` is indexed by rank.
    `unmerged_ids` are the tokens emitted directly when a pre-token matches them exactly, bypassing the merge rules.
    `special_strings` are the subset of those tokens that is extracted from a text before it is split.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    unmerged_ids: np.ndarray
    special_strings: tuple[bytes, ...]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of token ids."""
        keys = pair_key(left, right).ravel()
        slots = _hash_slots(keys, len(self.pair_keys))
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.pair_keys.take(slots[pending], mode="wrap")
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != EMPTY_SLOT)]
            slots[pending] += 1
        return self.pair_ranks.take(slots, mode="wrap").reshape(left.shape)

    def ranks_by_key(self) -> dict[int, int]:
        """Return the merge ranks as a dict for scalar lookups."""
        occupied = self.pair_keys != EMPTY_SLOT
        return dict(
            zip(
                self.pair_keys[occupied].tolist(),
                self.pair_ranks[occupied].tolist(),
                strict=True,
            )
        )


def _hash_slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Map keys to table slots using Fibonacci hashing. `size` must be a power of two."""
    return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 65 - size.bit_length()).view(
        np.int64
    )


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a `.tiktoken` rank file or a tokenizers `.json` file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
    if path.suffix == ".tiktoken":
        return _load_from_ranks(path)
    if path.suffix == ".json":
        return _load_from_merges(path)
    raise ValueError(f"{path} is neither a .tiktoken nor a .json vocabulary")


def _load_from_ranks(path: Path) -> Vocabulary:
    """Load a rank file, where adjacent tokens merge if their concatenation is a token, whose id is the rank."""
    lines = filter(None, path.read_bytes().splitlines())
    ids = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    ranks = {
        pair_key(ids[token[:split_at]], ids[token[split_at:]]): rank
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    }
    return _build_vocabulary(
        ids, ranks, list(range(max(ids.values()) + 1)), list(ids.values()), ()
    )


def _load_from_merges(path: Path) -> Vocabulary:
    """Load a tokenizer file, where only the listed pairs merge, ranked by their index in the list."""
    tokenizer = json.loads(path.read_text(encoding="utf-8"))
    _require_plain_byte_level(tokenizer, path)
    vocab = tokenizer["model"]["vocab"]
    alphabet = _byte_alphabet()
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in tokenizer["model"]["merges"]
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    special_ids = list(special_tokens.values())
    ids = {
        bytes(map(alphabet.get, token)): token_id
        for token, token_id in vocab.items()
        if token_id not in special_ids
    }
    ranks = {
        pair_key(vocab[left], vocab[right]): rank
        for rank, (left, right) in enumerate(merges)
    }
    merged_ids = [vocab[left + right] for left, right in merges]
    return _build_vocabulary(
        ids | special_tokens, ranks, merged_ids, special_ids, tuple(special_tokens)
    )


def _require_plain_byte_level(tokenizer: dict, path: Path) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[flag]
            for token in tokenizer["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable Latin-1 bytes map to themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _build_vocabulary(
    ids: dict[bytes, int],
    ranks: dict[int, int],
    merged_ids: list[int],
    unmerged_ids: list[int],
    special_strings: tuple[bytes, ...],
) -> Vocabulary:
    tokens_by_id = {token_id: token for token, token_id in ids.items()}
    size = 1 << (SLOTS_PER_PAIR * len(ranks) + 1).bit_length()
    pair_keys = [EMPTY_SLOT] * size
    pair_ranks = [NO_RANK] * size
    for (key, rank), slot in zip(
        ranks.items(),
        _hash_slots(np.fromiter(ranks, np.int64), size).tolist(),
        strict=True,
    ):
        while pair_keys[slot] != EMPTY_SLOT:
            slot = (slot + 1) % size
        pair_keys[slot], pair_ranks[slot] = key, rank
    return Vocabulary(
        tokens=pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        ),
        byte_ids=np.array([ids[bytes([byte])] for byte in range(256)]),
        pair_keys=np.array(pair_keys),
        pair_ranks=np.array(pair_ranks),
        merged_ids=np.array(merged_ids, np.int64),
        unmerged_ids=np.array(unmerged_ids, np.int64),
        special_strings=special_strings,
    )
