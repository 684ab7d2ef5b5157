"""Exact token counting that skips BPE merges for pre-tokens known to be a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from letterlake.llm.batches import sliced_udf
from letterlake.llm.columns import sanitize_text
from letterlake.llm.tokens.merging import merge
from letterlake.llm.tokens.pretokens import PreTokenizer, character_kinds
from letterlake.llm.tokens.vocabulary import Vocabulary


def single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token, verified by encoding each one up front.

    Vocabulary membership is not enough: an earlier merge across a token's split point can make it unreachable.
    """
    tokens = vocabulary.tokens.drop_null()
    _, offsets = merge(tokens, vocabulary)
    single_tokens = tokens.filter(np.diff(offsets) == 1)
    return pa.concat_arrays(
        [single_tokens, vocabulary.tokens.take(vocabulary.unmerged_ids)]
    ).unique()


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the number of ids that `encode` produces for the full, untruncated text.

    A special token counts as 1, and null or empty text counts as 0. Duplicate rows are preserved, empty input gives
    empty output, and only an existing `n_tokens` column is overwritten. Does not shuffle.
    """
    pre_tokenizer = PreTokenizer(character_kinds(), vocabulary.special_strings)
    single_tokens = single_token_strings(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        pretokens, text_offsets = pre_tokenizer.split(texts)
        dict_array = pretokens.dictionary_encode()
        merge_indices = np.flatnonzero(
            pc.invert(pc.is_in(dict_array.dictionary, single_tokens))
        )
        counts = np.ones(len(dict_array.dictionary), np.int64)
        _, offsets = merge(dict_array.dictionary.take(merge_indices), vocabulary)
        counts[merge_indices] = np.diff(offsets)
        cumulative_counts = np.append(
            0, np.cumsum(counts[dict_array.indices.to_numpy()])
        )
        return pa.array(np.diff(cumulative_counts[text_offsets]))

    return documents.withColumn(
        "n_tokens",
        sliced_udf(count_batch, "bigint", documents.sparkSession)(sanitize_text(text)),
    )
