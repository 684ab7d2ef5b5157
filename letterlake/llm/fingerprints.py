"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of lower-cased words weighted by term frequency. A sample selects a word and a level
below its weight, such that two texts collide with probability sum(min(a, b)) / sum(max(a, b)), their generalised
Jaccard similarity. All random draws derive from word hashes, so a fingerprint depends only on the text and the seed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.batches import EncodedWords, to_binary_array, sliced_udf
from letterlake.llm.columns import let, sanitize_text
from letterlake.settings import SEED

NUM_SAMPLES = 128

# Samples are stored as 16-bit hashes, so unrelated samples collide with probability 1 / 65,536.
SAMPLE_DTYPE = np.dtype("<u2")


def add_fingerprints(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    samples: int = NUM_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Add a binary fingerprint column `name`, computed over the full text without truncation or a shuffle.

    Word order is ignored, so duplicate rows and reordered texts have equal fingerprints. Null texts and texts
    without words get an all-zero fingerprint. Ties between words within a sample are broken by hash.
    Empty input gives empty output. An existing `name` column is replaced; other columns are unchanged.
    """
    fingerprint_udf = sliced_udf(
        lambda texts: _fingerprint_texts(texts, samples, seed), "binary"
    )
    return documents.withColumn(name, fingerprint_udf(sanitize_text(text)))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    This estimates the generalised Jaccard similarity with a standard error of at most 0.5 / sqrt(samples).
    """
    sample_bytes = F.lit(SAMPLE_DTYPE.itemsize)

    def compute_match_ratio(pair: Column) -> Column:
        first, second = pair["left"], pair["right"]
        positions = F.sequence(F.lit(1), F.length(first), sample_bytes)
        matches = F.filter(
            positions,
            lambda pos: first.substr(pos, sample_bytes)
            == second.substr(pos, sample_bytes),
        )
        return F.array_size(matches) * sample_bytes / F.length(second)

    return let(F.struct(left.alias("left"), right.alias("right")), compute_match_ratio)


def _fingerprint_texts(texts: pa.Array, samples: int, seed: int) -> pa.Array:
    words = EncodedWords.of(pc.utf8_lower(texts))
    doc_word_keys, counts = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    doc_indices, doc_offsets = np.unique(doc_word_keys >> 32, return_index=True)

    # A term is a (word, weight) pair. Many texts share terms, so deduplicate them and sample each only once.
    terms, term_codes = np.unique(doc_word_keys << 32 | counts, return_inverse=True)
    word_hashes = [
        xxhash.xxh64_intdigest(word, seed)
        for word in words.distinct.cast(pa.binary()).to_pylist()
    ]
    term_hashes = np.array(word_hashes, np.uint64)[terms >> 32]
    log_weights = np.log(terms & 0xFFFFFFFF).astype(np.float32)

    fingerprints = np.zeros((len(texts), samples), SAMPLE_DTYPE)
    for sample_index, salt in enumerate(
        _splitmix64(np.arange(1, samples + 1, dtype=np.uint64))
    ):
        hash_values = _weighted_minhash_values(term_hashes ^ salt, log_weights)
        fingerprints[doc_indices, sample_index] = np.minimum.reduceat(
            hash_values[term_codes], doc_offsets
        ).astype(SAMPLE_DTYPE)
    return to_binary_array(fingerprints.ravel(), np.arange(len(texts) + 1) * samples)


def _weighted_minhash_values(keys: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return each term's value for one sample: its score in the high 32 bits, its (word, level) hash in the low 32.

    Positive floats sort in the same order as their bit patterns, so a text's minimum value identifies its sample.
    """
    first_bits = _splitmix64(keys)
    second_bits = _splitmix64(first_bits)
    step = _gamma_draw(first_bits)
    scale = _gamma_draw(second_bits)
    shift = _uniform_draw(first_bits, 2)
    level = np.floor(log_weights / step + shift)
    score = scale * np.exp(-step * (level - shift + 1))
    return (
        score.view(np.uint32).astype(np.uint64) << 32
        | _splitmix64(second_bits + level.astype(np.uint64)) >> 32
    )


def _gamma_draw(bits: np.ndarray) -> np.ndarray:
    """Draw from Gamma(2, 1) by summing two exponential draws."""
    return -np.log(_uniform_draw(bits, 0) * _uniform_draw(bits, 1))


def _uniform_draw(bits: np.ndarray, chunk_index: int) -> np.ndarray:
    """Draw uniformly from the open interval (0, 1), using one of the three 21-bit chunks of 64 random bits."""
    return ((bits >> 21 * chunk_index).astype(np.int32) & 2**21 - 1).astype(
        np.float32
    ) / 2**21 + 2.0**-22


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, using its published constants."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31
