"""Dense text features: lexicon densities, second-person proximity, capitalization, punctuation and obfuscation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from letterlake.llm.batches import EncodedWords, sliced_udf
from letterlake.llm.word_lists import ABUSIVE_WORDS, SECOND_PERSON

# Words are stemmed to a prefix of this length to group inflections. In the lexicon, stems end in a hyphen.
STEM_LETTERS = 5

# Each distinct word form counts as separate evidence for its stem, capped at this many per text.
MAX_FORMS = 3

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
    "7": "t",
}
OBFUSCATED_WORD_PATTERN = r"\pL[0-9@$*!#_]+\pL|(\pL[.\-]){3}"

# Each threshold produces a density feature over the terms with at least that strength.
STRENGTH_THRESHOLDS = (0.3, 0.5, 0.7, 0.85)
NUM_TOP_TERMS = 3


@dataclass(frozen=True)
class Lexicon:
    """Words and stems associated with toxic text. Each row of `weights` is one version, with strengths from 0 to 1."""

    terms: pa.Array
    weights: np.ndarray


def extract_terms(text: Column) -> Column:
    """Return a text's distinct words and stems as (`term`, `forms` count) structs, normalized for lexicon lookup."""

    def list_terms(texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        normalized = _normalize_words(words.distinct).dictionary_encode()
        stems = _stem_words(normalized.dictionary).dictionary_encode()
        row_ids, word_codes, _ = _count_pairs(
            words.owners, normalized.indices.take(words.codes)
        )
        stem_codes = pc.add(stems.indices.take(word_codes), len(normalized.dictionary))
        row_ids, codes, form_counts = _count_pairs(
            np.tile(row_ids, 2), pa.concat_arrays([pa.array(word_codes), stem_codes])
        )
        terms = pa.concat_arrays([normalized.dictionary, stems.dictionary]).take(codes)
        entries = pa.StructArray.from_arrays(
            [terms, pa.array(form_counts.clip(max=MAX_FORMS))], ["term", "forms"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(texts) + 1)).astype(np.int32),
            entries,
        )

    return sliced_udf(list_terms, "array<struct<term: string, forms: bigint>>")(text)


def extract_features(text: Column, lexicon: Lexicon, version: Column) -> Column:
    """Return the full text's feature array using the given lexicon version. A text with no words gives all zeros."""

    def featurize(texts: pa.Array, versions: pa.Array) -> pa.Array:
        matrix = np.column_stack(
            list(measure(texts, lexicon, versions.to_numpy()).values())
        ).astype(float)
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return sliced_udf(featurize, "array<double>")(text, version)


def measure(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute all features, returning a dict from feature name to an array with one value per text."""
    words = EncodedWords.of(texts)
    raw_words = words.distinct
    normalized = _normalize_words(words.distinct)

    def expand_to_words(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[words.codes]

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts))

    def count_matches(pattern: str) -> np.ndarray:
        return sum_per_text(
            expand_to_words(pc.count_substring_regex(raw_words, pattern))
        )

    n_words = np.maximum(sum_per_text(None), 1)
    n_characters = np.maximum(
        sum_per_text(expand_to_words(pc.utf8_length(raw_words))), 1
    )
    is_obfuscated = expand_to_words(
        pc.match_substring_regex(raw_words, OBFUSCATED_WORD_PATTERN)
    )
    is_second_person = expand_to_words(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    features = {
        "log_words": np.log(n_words),
        "capital_rate": count_matches(r"\p{Lu}") / n_characters,
        "shouted_word_rate": sum_per_text(expand_to_words(pc.utf8_is_upper(raw_words)))
        / n_words,
        "punctuation_rate": count_matches(r"\pP") / n_characters,
        "exclamation_rate": count_matches(r"[!?]") / n_words,
        "obfuscation_rate": sum_per_text(is_obfuscated) / n_words,
        "second_person_density": sum_per_text(is_second_person) / n_words,
    }

    hostility = np.zeros(len(words.codes))
    for kind, word_list in ABUSIVE_WORDS.items():
        hits = expand_to_words(pc.is_in(normalized, pa.array(word_list)))
        features[f"{kind}_density"] = sum_per_text(hits) / n_words
        hostility = np.maximum(hostility, hits)
    weights = np.pad(lexicon.weights, ((0, 0), (0, 1)))
    for kind, terms in {"word": normalized, "stem": _stem_words(normalized)}.items():
        strength = weights[
            versions[words.owners],
            expand_to_words(pc.index_in(terms, lexicon.terms).fill_null(-1)),
        ]
        features[f"learned_{kind}_density"] = sum_per_text(strength**2) / n_words
        hostility = np.maximum(hostility, strength)

    hostile_indices = np.flatnonzero(hostility)
    row_ids = words.owners[hostile_indices]
    strengths = hostility[hostile_indices]
    for threshold in STRENGTH_THRESHOLDS:
        features[f"hostile_density_{threshold}"] = (
            np.bincount(row_ids, strengths >= threshold, len(texts)) / n_words
        )
    proximity_scores = strengths / _distance_to_nearest(
        np.flatnonzero(is_second_person), hostile_indices, words.owners
    )
    features["second_person_proximity"] = (
        np.bincount(row_ids, proximity_scores, len(texts)) / n_words
    )
    features["obfuscated_hostile_rate"] = (
        np.bincount(row_ids, strengths * is_obfuscated[hostile_indices], len(texts))
        / n_words
    )
    return features | _top_strengths(row_ids, strengths, len(texts))


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase each word, decode leetspeak and strip the remaining non-letters. Words with no letters become null."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(raw_words), r"^[^\pL\pN@$]+|[^\pL\pN]+$", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, symbol, letter)
    letters = pc.replace_substring_regex(words, r"\PL+", "")
    return pc.if_else(pc.match_substring_regex(raw_words, r"\pL"), letters, None).cast(
        pa.string()
    )


def _stem_words(words: pa.Array) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "-", ""
    )
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(words), STEM_LETTERS), stems, None
    )


def _count_pairs(
    row_ids: np.ndarray, codes: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row id, code) pairs in ascending order with their counts, ignoring null codes."""
    filled_codes = codes.fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (row_ids << 32 | filled_codes)[filled_codes >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _distance_to_nearest(
    targets: np.ndarray, positions: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words, at least 1, from each position to the nearest target in the same text."""
    distance = np.full(len(positions), np.inf)
    for side in (-1, 0) if len(targets) else ():
        nearest = targets.take(np.searchsorted(targets, positions) + side, mode="clip")
        distance = np.minimum(
            distance,
            np.where(
                row_ids[nearest] == row_ids[positions], abs(nearest - positions), np.inf
            ),
        )
    return np.maximum(distance, 1)


def _top_strengths(
    row_ids: np.ndarray, strengths: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    """Return the strengths of each text's most hostile words. Unlike densities, these are not diluted by text length."""
    order = np.lexsort((-strengths, row_ids))
    ranks = np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
    return {
        f"strongest_{rank + 1}": np.bincount(
            row_ids, strengths[order] * (ranks == rank), n_texts
        )
        for rank in range(NUM_TOP_TERMS)
    }
