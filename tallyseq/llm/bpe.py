"""BPE encoding and decoding of texts, using a Hugging Face ``tokenizers`` JSON file.

The library is only used to normalise and pre-tokenize the distinct words of a chunk, so its Unicode rules apply
exactly. ``merge_tree`` applies the merges, and vectorised operations assemble the token ids and decoded texts.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyseq.llm.arrays import lengths_to_offsets
from tallyseq.llm.corpus import column_array, document_texts, map_chunks
from tallyseq.llm.merge_tree import MergeTable, merge_words
from tallyseq.llm.words import Words, as_binary, as_lists, encode_lists, text_bytes

_END_OF_LATIN = 0x250
_PUNCTUATION = ".,"


def _byte_characters() -> list[str]:
    """Return the byte-level alphabet: printable non-space bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Its pre-tokenizer must split before spaces."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        match_flags = ("single_word", "lstrip", "rstrip", "normalized")
        options = [
            *map(model.get, unsupported),
            *(token[flag] for token in added_tokens for flag in match_flags),
        ]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(options) or decoder not in (None, "ByteLevel"):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        vocab = model["vocab"]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._splitter = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        self._plain_word, self._plain_spelling = self._learn_plain_words()

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                np.int64,
            ).reshape(-1, 3)
        )
        suffixes = ("", model.get("end_of_word_suffix") or "")
        self._symbols = np.array(
            [
                [vocab.get(chr(code) + suffix, -1) for code in range(512)]
                for suffix in suffixes
            ]
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        self._separator = b"" if decoder else b" "
        self._spellings = pa.array(_decode_tokens(tokens, bool(decoder)), pa.binary())

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "BytePairCodec":
        """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                    encoding="utf-8"
                )
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids. Special tokens already in the text are recognised, but none are added."""
        words = _split_before_spaces(texts)
        pretokens = encode_lists(self._pre_split(words.vocabulary))
        ids = words.subdivide(pretokens.subdivide(self._merge(pretokens.vocabulary)))
        return as_lists(ids.codes, ids.offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(as_lists(tokens, offsets), pa.scalar(self._separator))
        return pa.array(
            (text.decode(errors="replace") for text in joined.to_pylist()), pa.string()
        )

    def _pre_split(self, words: pa.Array) -> pa.Array:
        """Pre-tokenize each word. Most are plain (Latin letters, optional "." or ",") and take a batched fast path."""
        is_plain = pc.match_substring_regex(words, self._plain_word)
        translated = "\n".join(words.filter(is_plain).to_pylist()).translate(
            self._plain_spelling
        )
        plain = pc.split_pattern(
            pa.array(translated.split("\n") if translated else [], pa.string()), "\t"
        )
        fallback = pa.array(
            map(self._piece_finder(), words.filter(pc.invert(is_plain)).to_pylist()),
            plain.type,
        )
        order = np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([fallback, plain]).take(np.argsort(order))

    def _piece_finder(self) -> Callable[[str], list[str]]:
        """Return a function that pre-tokenizes a word using the library.

        Added tokens are marked with a leading space, which no other pre-token can have.
        """
        tokenizer = Tokenizer.from_str(self._splitter)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_re = re.compile(
            "("
            + "|".join(
                [*map(re.escape, sorted(self._added, key=len, reverse=True)), "(?!)"]
            )
            + ")"
        )

        def pre_tokenize(word: str) -> list[str]:
            if not added_re.search(word):
                return [pretoken for pretoken, _ in split(normalize(word))]
            parts = enumerate(added_re.split(word))
            return [
                pretoken
                for i, part in parts
                for pretoken in ([f" {part}"] if i % 2 else pre_tokenize(part))
            ]

        return pre_tokenize

    def _learn_plain_words(self) -> tuple[str, dict[int, str]]:
        """Probe the library with each Latin letter and return the regex and translation table for plain words."""
        pre_tokenize = self._piece_finder()
        prefix = pre_tokenize(" xx")[0].removesuffix("xx")
        splits_as_expected = all(
            pre_tokenize(f"xx xx{punct}") == ["xx", f"{prefix}xx", punct]
            for punct in _PUNCTUATION
        )
        if not splits_as_expected or any(
            re.fullmatch(rf"[\w {_PUNCTUATION}]*", token) for token in self._added
        ):
            return "^$", {}
        probes = {
            letter: pre_tokenize(f"x{letter}x")
            for letter in map(chr, range(_END_OF_LATIN))
            if letter.isalpha()
        }
        letters = {
            letter: pretokens[0][1:-1]
            for letter, pretokens in probes.items()
            if len(pretokens) == 1
        }
        translation = (
            letters | {" ": prefix} | {punct: f"\t{punct}" for punct in _PUNCTUATION}
        )
        return f"^ ?[{''.join(letters)}]+[{_PUNCTUATION}]?$", str.maketrans(translation)

    def _merge(self, pretokens: pa.Array) -> Words:
        """Apply the BPE merges and return the token ids of each distinct pre-token."""
        is_added = pc.starts_with(pretokens, " ")
        masked = pc.if_else(is_added, " ", pretokens)
        code_points = np.frombuffer(
            "".join(masked.to_pylist()).encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(masked).to_numpy())
        symbols = self._symbols[0].take(code_points)
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbols[1, code_points[last_indices]]
        added_ids = [
            self._added[token[1:]] for token in pretokens.filter(is_added).to_pylist()
        ]
        symbols[last_indices[is_added.to_numpy(zero_copy_only=False)]] = added_ids
        in_vocab = symbols >= 0
        ids, offsets = merge_words(
            symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets], self._merges
        )
        return Words(self._spellings, ids.astype(np.int32), offsets)


def encode(
    docs: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Encode each row, returning doc_id, ids and optionally the decoded text. Null or empty text gives empty ids."""

    def encode_chunk(chunk: pa.Table) -> pa.Table:
        ids = codec.encode(column_array(chunk, "text"))
        return pa.table(
            {"doc_id": chunk["doc_id"], "ids": ids}
            | ({"decoded": codec.decode(ids)} if with_decoded else {})
        )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_chunks(document_texts(docs), encode_chunk, schema, share=0.5)


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text). Null or empty ids give an empty string."""

    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded.select(
        "doc_id", F.arrow_udf(decode_ids, "string")("ids").alias("text")
    )


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split before each space followed by a visible character, where the pre-tokenizer would split anyway."""
    data, offsets = text_bytes(texts)
    # Non-ASCII whitespace starts with the UTF-8 lead bytes C2 and E1 to E3.
    is_visible = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = as_binary(data, boundaries).view(pa.string()).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def _decode_tokens(tokens: list[str | None], byte_level: bool) -> list[bytes | None]:
    """Convert each token to bytes, through the byte-level alphabet where it applies and as UTF-8 otherwise."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_characters())}
    return [
        token
        and (
            bytes(map(char_to_byte.get, token))
            if byte_level and char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
