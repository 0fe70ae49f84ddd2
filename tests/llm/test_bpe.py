import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.errors import ConfigurationError
from meterhouse.llm import bpe
from meterhouse.llm.bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    RankQueue,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    plan_of,
    make_random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_token_ids(tokenizer, text):
    return np.frombuffer(tokenizer.encode(text), "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.text(
        st.sampled_from("ab 'st\n\t\r1é漢\x00\x1c\x85\xa0 ́🙂")
        | st.characters(max_codepoint=0x52F)
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = encode_token_ids(tokenizer, text)
    assert ids == expected_ids(text)
    assert tokenizer.decode(np.array(ids, int)) == text.encode()


def test_very_long_pretokens_and_tied_merges(tokenizer, expected_ids):
    for text in (
        "a" * 20_001,
        make_random_text(1, 3000).replace(" ", ""),
        "漢字" * 3000,
        " " * 5000 + "x",
    ):
        assert encode_token_ids(tokenizer, text) == expected_ids(text)


def test_newly_formed_lower_rank_pair_is_merged_first():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aba": 256, b"ab": 257}
    assert encode_token_ids(Tokenizer(ranks), "abab") == [256, ord("b")]


def test_queue_orders_by_rank_then_position():
    rng, queue = random.Random(0), RankQueue(300_000)
    entries = [
        (rng.choice([0, 63, 64, 4096, 299_999, rng.randrange(300_000)]), -i)
        for i in range(500)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries) and not list(queue.drain())


def test_full_cache_does_not_affect_encoding(expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_PRETOKENS", 40)
    text = make_random_text(3, 200) * 3
    assert encode_token_ids(Tokenizer.from_file(), text) == expected_ids(text)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ConfigurationError):
        Tokenizer({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(
    spark, tokenizer, expected_ids, packed
):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> é"),
        (3, "twice"),
        (3, "twice"),
        (4, make_random_text(2, 50) * 4000),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows)), tokenizer, packed=packed
    )
    decoded_rows = decode_tokens(encoded_df, tokenizer).collect()

    assert [(row.doc_id, row.decoded.decode()) for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    for row in decoded_rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == expected_ids(row.text or "") and row.n_tokens == len(ids)
    assert_conflicting_columns_preserved(decoded_rows)
    assert "Exchange" not in plan_of(encoded_df)


def test_handles_unknown_ids_and_empty_input(spark, tokenizer, expected_ids):
    token_ids_df = spark.createDataFrame(
        [(None,), ([None, -5, 10**6, *expected_ids("ok")],)], "token_ids array<int>"
    )
    assert [
        row.decoded.decode() for row in decode_tokens(token_ids_df, tokenizer).collect()
    ] == ["", "�" * 3 + "ok"]
    assert encode_texts(documents(spark, []), tokenizer).collect() == []
