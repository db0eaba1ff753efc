import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyseq.llm import bpe
from tallyseq.llm.merge_tree import MergeTable, merge_words
from tests.llm.made_up import documents, sort_rows, make_edge_case_documents
from tests.support import frame, collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'LL",
    "Σ",
    "ΑΣ",
    "İ",
    "́",
    "e",
    "aaaa",
    "12",
    "!",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    return bpe.BytePairCodec.from_file(request.param), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merge_table = MergeTable(np.array([(1, 2, 5), (0, 0, 3), (0, 1, 4), (3, 0, 6)]))
    ids, offsets = merge_words(
        np.array([0, 0, 0, 0, 0, 0, 1, 2, 2]), np.array([0, 5, 5, 8, 9]), merge_table
    )
    assert (ids.tolist(), offsets.tolist()) == ([3, 6, 0, 5, 2], [0, 2, 2, 4, 5])


@settings(deadline=None, database=None, max_examples=300)
@for_all(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_round_trip_matches_reference_on_arbitrary_text(tokenizers, texts):
    codec, reference = tokenizers
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(reference, text) for text in texts
    ]


def test_encode_matches_reference_on_latin_characters(tokenizers):
    codec, reference = tokenizers
    texts = [f"{char}, a{char} {char}{char}. {char}" for char in map(chr, range(0x300))]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_round_trip(reference, text)[0] for text in texts
    ]


def test_encode_handles_edge_cases_and_very_long_words(either_spark, tokenizers):
    codec, reference = tokenizers
    rows = [
        *make_edge_case_documents(),
        (90, "a" * 20_001),
        (91, "".join(random.Random(0).choices("etaoinshr", k=20_000))),
    ]
    result_df = bpe.encode(documents(either_spark, rows), codec, with_decoded=True)
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *reference_round_trip(reference, text)) for doc_id, text in rows
    )
    assert bpe.encode(documents(either_spark, []), codec).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    codec = bpe.BytePairCodec.from_file("byte_bpe_50k.json")
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_documents()), codec), codec
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )


def test_decode_handles_null_empty_and_out_of_range_ids(spark, tokenizers):
    codec, reference = tokenizers
    encoded_df = frame(
        spark,
        [(1, None), (2, []), (3, [None, -1, 64, 10**6, 127])],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, codec)) == [
        (1, ""),
        (2, ""),
        (3, reference.decode([64, 127])),
    ]
