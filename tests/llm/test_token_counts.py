import os
from base64 import b64decode
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows
from yieldgap.llm import queries
from yieldgap.llm.pre_tokens import (
    BYTE_LEVEL_PATTERN,
    ByteLevelVocabulary,
    JsonVocabulary,
    load_vocabulary,
)
from yieldgap.llm.token_counts import count_tokens, count_pre_tokens

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TIKTOKEN_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\x00",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u3000",
    "▁",
    "'",
    "'",
    "s",
    "re",
    "l",
    "T",
]
FRAGMENTS += [
    "word",
    "!",
    "7",
    "²",
    "é",
    "\u0301",
    "語",
    "😀",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "<s>",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def vocabulary(name):
    return load_vocabulary(get_tokenizer_path(name))


@cache
def library(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    if name in TIKTOKEN_FILES:
        with open(get_tokenizer_path(name)) as lines:
            ranks = {
                b64decode(token): int(rank) for token, rank in map(str.split, lines)
            }
        return Encoding(
            name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def reference_token_counts(rows, name=BYTES):
    return [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES, *TIKTOKEN_FILES])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_counts_summed_over_pre_tokens_match_reference_tokenizer(name, texts):
    pre_tokens, offsets = vocabulary(name).split(pa.array(texts, pa.binary()))
    cumulative_counts = np.cumsum([0, *vocabulary(name).count(pre_tokens.to_pylist())])
    assert np.diff(cumulative_counts[offsets]).tolist() == [
        len(library(name)(text)) for text in texts
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS[:-4]) | st.text(max_size=2)).map("".join))
def test_byte_level_splits_match_reference_pre_tokenizer(text):
    byte_vocab = vocabulary(BYTES)
    assert isinstance(byte_vocab, ByteLevelVocabulary)
    expected = [
        text[start:end]
        for _, (start, end) in byte_vocab.tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert byte_vocab.split(pa.array([text], pa.binary()))[0].to_pylist() == expected


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_counts(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in expected],
    )


def test_each_distinct_pre_token_is_counted_once(spark):
    counts_df = count_pre_tokens(
        documents(spark, ["the cat the dog", " the zorpish", None]), vocabulary(BYTES)
    )
    assert_same_rows(
        counts_df,
        [
            ("the", 1, 1),
            (" the", 2, 1),
            (" cat", 1, 1),
            (" dog", 1, 1),
            (" zorpish", 1, 3),
        ],
    )


@pytest.mark.parametrize(
    "name, n_common",
    [
        (BYTES, 0),
        (BYTES, 50),
        (BYTES, 10**6),
        (WORDS, 50),
        (PIECES, 50),
        (TIKTOKEN_FILES[1], 50),
    ],
)
def test_edge_case_counts_are_independent_of_broadcast_size(spark, name, n_common):
    rows = [
        (None, "no id"),
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "it's <|endoftext|>  twice \n"),
    ]
    rows += [
        (4, prose(1, 30_000)),
        (5, "ab" * 20_000),
        *((n, "a group of copies") for n in range(6, 200)),
    ]
    assert_same_rows(
        count_tokens(table(spark, DOCUMENT_SCHEMA, rows), vocabulary(name), n_common),
        reference_token_counts(rows, name),
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    assert count_tokens(documents(spark, []), vocabulary(BYTES)).collect() == []
    # Simulate corrupt input with a truncated UTF-8 sequence.
    corrupt_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ok \xc3").cast("string").alias("text")
    )
    assert_same_rows(
        count_tokens(corrupt_df, vocabulary(BYTES)),
        reference_token_counts([(0, "ok \ufffd")]),
    )


def test_rejects_vocabulary_with_unsupported_special_token():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="not supported"):
        JsonVocabulary(tokenizer)
