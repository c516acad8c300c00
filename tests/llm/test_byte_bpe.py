import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from costloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from costloom.llm.queries import RANK_FILE, bpe_round_trip
from costloom.llm.vocabularies import resolve_tokenizer_path, read_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    values_by_id,
)


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(read_ranks(resolve_tokenizer_path(RANK_FILE)))


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_tiktoken_for_merge_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(600)]
    tokenizer = ByteBpe(ranks)
    expected = list(map(make_tiktoken_encoder(ranks), texts))
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == expected
    assert [
        tokenizer.encode_texts(pa.array([text]))[0].as_py() for text in texts
    ] == expected


def test_encoding_matches_tiktoken_for_mixed_unicode_scripts(tokenizer):
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0x500)),
        *map(chr, range(0x2000, 0x2070)),
        *" " * 300,
        *"'sdt" * 50,
        *"漢字🙂　﻿",
    ]
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(300)]
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(tokenizer.ranks), texts)
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2)
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert values_by_id(docs, tokenizer.encode("text")) == list(
        map(make_tiktoken_encoder(tokenizer.ranks), texts)
    )
    assert values_by_id(docs, tokenizer.decode(tokenizer.encode("text"))) == [
        text.encode() for text in texts
    ]
    assert docs.limit(0).select(tokenizer.round_trip("text")).collect() == []
    assert values_by_id(
        make_documents(spark, [None]), tokenizer.round_trip("text")
    ) == [([], b"")]


def test_long_pretoken_is_merged_without_splitting(tokenizer):
    text = "".join(random.Random(0).choices("etaoin", k=30_000))
    assert tokenizer.encode_texts(pa.array([text]))[0].as_py() == make_tiktoken_encoder(
        tokenizer.ranks
    )(text)


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    cases = [None, [0, None], [-1], [10**6], [], [0]]
    token_ids_df = spark.createDataFrame(
        enumerate(cases), "doc_id long, ids array<int>"
    )
    assert values_by_id(token_ids_df, tokenizer.decode("ids")) == [
        None,
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_encoding_matches_tiktoken_on_sample_data(spark, sample_dir, tokenizer):
    encode = make_tiktoken_encoder(tokenizer.ranks)
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        token_ids = encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert sorted(bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)
