"""Byte-level BPE encoding and decoding of whole texts.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers. Training loaders can
memory-map that layout, and Spark can slice, concatenate and hash it without Python. Both operators work row by row
and never shuffle; only the vocabulary, whose size is fixed by its file, is shipped to the tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.batches import (
    to_binary_array,
    flatten_bytes,
    concat_binary_runs,
    sliced_udf,
)
from letterlake.llm.columns import named, sanitize_text
from letterlake.llm.tokens.merging import merge
from letterlake.llm.tokens.pretokens import PreTokenizer, character_kinds
from letterlake.llm.tokens.vocabulary import Vocabulary

ID_DTYPE = np.dtype("<u4")
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a `token_ids` column matching the vocabulary's reference tokenizer, without inserting special tokens.

    Null or empty text produces no ids. Rank ties are broken by merging the leftmost pair first. A pre-token of n
    bytes takes O(n log n), so texts are never truncated. Duplicate rows are preserved, empty input gives empty
    output, and only an existing `token_ids` column is overwritten.
    """
    pre_tokenizer = PreTokenizer(character_kinds(), vocabulary.special_strings)
    unmerged_tokens = vocabulary.tokens.take(vocabulary.unmerged_ids)
    unmerged_ids = to_binary_array(
        vocabulary.unmerged_ids.astype(ID_DTYPE), np.arange(len(unmerged_tokens) + 1)
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        pretokens, text_offsets = pre_tokenizer.split(texts)
        dict_array = pretokens.dictionary_encode()
        known_ids = unmerged_ids.take(
            pc.index_in(dict_array.dictionary, unmerged_tokens)
        )
        ids, offsets = merge(
            dict_array.dictionary.filter(known_ids.is_null()), vocabulary
        )
        encoded = pc.replace_with_mask(
            known_ids,
            known_ids.is_null(),
            to_binary_array(ids.astype(ID_DTYPE), offsets),
        )
        return concat_binary_runs(encoded.take(dict_array.indices), text_offsets)

    encode_udf = sliced_udf(encode_texts, "binary", documents.sparkSession)
    return documents.withColumn("token_ids", encode_udf(sanitize_text(text)))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the bytes of the token ids. A partial sequence may not be valid UTF-8.

    Null ids decode to empty bytes, and an out-of-vocabulary id decodes to the replacement character. Rows and other
    columns are handled as in `encode`.
    """
    tokens = pa.concat_arrays([vocabulary.tokens, pa.nulls(1, pa.binary())]).fill_null(
        UNKNOWN_TOKEN
    )

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        flat_ids, offsets = _flatten_ids(packed_ids)
        return concat_binary_runs(
            tokens.take(np.minimum(flat_ids, len(tokens) - 1)), offsets
        )

    return encoded.withColumn(
        "decoded",
        sliced_udf(decode_ids, "binary", encoded.sparkSession)(_ids_or_empty(ids)),
    )


def id_count(ids: str = "token_ids") -> Column:
    """Return the number of token ids in a packed binary column."""
    return F.floor(F.length(_ids_or_empty(ids)) / ID_DTYPE.itemsize)


def id_array(ids: str = "token_ids") -> Column:
    """Unpack a binary column of token ids into an integer array."""

    def unpack(packed_ids: pa.Array) -> pa.Array:
        flat_ids, offsets = _flatten_ids(packed_ids)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_ids.astype(np.int32)
        )

    return sliced_udf(unpack, "array<int>")(_ids_or_empty(ids))


def _ids_or_empty(ids: str) -> Column:
    return F.coalesce(named(ids), F.lit(b""))


def _flatten_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % ID_DTYPE.itemsize).any():
        raise ValueError("token ids must be whole 32-bit integers")
    return data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize
