"""Split batches of texts into words.

Words are dictionary-encoded, so hashing, normalising or tokenising happens once per distinct word in a batch.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyseq.llm.arrays import lengths_to_offsets, concat_ranges


class Words(NamedTuple):
    """Dictionary-encoded texts: text ``i`` has the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def subdivide(self, subwords: "Words") -> "Words":
        """Replace each word with its subwords. ``subwords`` must contain one text per vocabulary entry."""
        lengths = np.diff(subwords.offsets)[self.codes]
        codes = subwords.codes[concat_ranges(subwords.offsets[self.codes], lengths)]
        return Words(
            subwords.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets]
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    return encode_lists(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, for matching that ignores case, punctuation and whitespace."""
    words = split_words(texts)
    subwords = pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    return words.subdivide(encode_lists(subwords))


def term_lists(texts: pa.Array) -> pa.Array:
    """Return the terms of each text as a list of strings."""
    terms = split_terms(texts)
    return as_lists(terms.vocabulary.take(terms.codes), terms.offsets)


def encode_lists(lists: pa.Array) -> Words:
    """Dictionary-encode the non-empty strings of each list."""
    strings, offsets = drop_empty_strings(lists)
    encoded = strings.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def drop_empty_strings(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and drop empty strings, returning the remaining strings and the list offsets."""
    strings = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(strings).to_numpy() > 0
    return (
        (strings, offsets)
        if non_empty.all()
        else (strings.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group sorted batch-level spans into a list of (start, end) per text, relative to the start of that text."""
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    return as_lists(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        list_offsets,
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offset of each text."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, itertools.repeat(seed)),
        np.uint64,
        len(encoded),
    )
