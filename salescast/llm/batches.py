"""Vectorized text processing on Arrow batches within a Spark task."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.llm.columns import null_to_empty

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 2**21


def to_arrow_text(text: Column | str) -> Column:
    """Sanitize text for Arrow kernels: convert null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str, chunk_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``chunk_fn`` to chunks of rows in an Arrow UDF.

    ``chunk_fn`` receives whole texts, with nulls converted to empty strings, and must return one value per text.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(texts[row_slice]) for row_slice in chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic, or Spark would duplicate the call in every filter it infers from the result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        to_arrow_text(text)
    )


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices, each with at most ``CHUNK_BYTES`` of text excluding its last row."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the flattened words in order, with each word's source row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def window_hashes(
    words: pa.DictionaryArray, row_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of the ``width``-word n-gram starting at each word, and a mask of the complete n-grams."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        words.indices.to_numpy()
    ]
    num_words = len(row_ids)
    padded_hashes = np.pad(word_hashes, (0, width))
    padded_row_ids = np.pad(row_ids, (0, width), constant_values=-1)
    hashes = np.zeros(num_words, np.uint64)
    for offset in range(width):
        in_same_row = padded_row_ids[offset : offset + num_words] == row_ids
        hashes += padded_hashes[offset : offset + num_words] * in_same_row
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes, in_same_row


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def as_lists(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def as_struct(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
