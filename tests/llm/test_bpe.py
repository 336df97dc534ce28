import hashlib
import random
import sys
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shelfline.llm import vocabulary
from shelfline.llm.batches import binary_array, flatten_bytes
from shelfline.llm.bpe import TreeBpe, decode_documents, encode_documents
from shelfline.llm.queries import MULTILINGUAL_RANKS_FILE, bpe_round_trip
from shelfline.llm.vocabulary import TOKEN_ID_DTYPE, get_vocabulary_path
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    generate_text,
    load_sample_texts,
    tiktoken_encoding,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def bpe():
    return TreeBpe.from_file(get_vocabulary_path(MULTILINGUAL_RANKS_FILE))


def assert_matches_tiktoken(bpe, texts):
    ids, offsets = bpe.encode(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert ids[start:end].tolist() == tiktoken_encoding(
            MULTILINGUAL_RANKS_FILE
        ).encode_ordinary(text), ascii(text[:80])
    assert bpe.decode(ids, offsets) == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_at_all_pre_token_boundaries():
    small_cache_bpe = TreeBpe.from_file(
        get_vocabulary_path(MULTILINGUAL_RANKS_FILE), words=500, merges=200
    )
    for seed in range(4):
        assert_matches_tiktoken(small_cache_bpe, generate_edge_case_texts(seed, 2000))


@pytest.mark.parametrize(("words", "times_encoded"), [(100, 2), (10_000, 1)])
def test_word_cache_evicts_only_when_over_capacity(monkeypatch, words, times_encoded):
    bounded_cache_bpe = TreeBpe.from_file(
        get_vocabulary_path(MULTILINGUAL_RANKS_FILE), words=words
    )
    encoded_words = []
    encode_word = bounded_cache_bpe._encode_word
    monkeypatch.setattr(
        bounded_cache_bpe,
        "_encode_word",
        lambda word: encoded_words.append(word) or encode_word(word),
    )
    for text in ("first", generate_text(1, 1000), "first"):
        assert_matches_tiktoken(bounded_cache_bpe, [text])
    assert encoded_words.count(b"first") == times_encoded


def test_split_offsets_preserve_pre_tokens():
    texts = generate_edge_case_texts(9, 20_000, pieces=8)
    data, offsets = flatten_bytes(pa.array(texts))
    words = (
        binary_array(data, vocabulary.find_split_offsets(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )
    assert [*chain(*map(vocabulary.pre_tokens, words))] == [
        *chain(*map(vocabulary.pre_tokens, texts))
    ]


def test_encoding_matches_tiktoken_for_long_pre_tokens(bpe):
    long_word = generate_text(1, 1500).replace(" ", "")
    repetitive_texts = [
        "a" * 5001,
        " " + "a" * 3000,
        "." * 2049,
        " " * 999 + "x",
        "中文" * 700,
        "10" * 900,
    ]
    assert_matches_tiktoken(bpe, [long_word, *repetitive_texts])


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {
        bytes([prefix, byte]): 256 * prefix + byte
        for prefix in b"a1."
        for byte in range(256)
    }
    reference_encoding = tiktoken.Encoding(
        "probe",
        pat_str=vocabulary.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    for prefix in "a1.":
        ids = np.array(
            reference_encoding.encode_ordinary(
                "".join(f"{prefix}{character}\n" for character in characters[128:])
            )
        )
        expected_merged = ids[np.flatnonzero(np.append(10, ids[:-1]) == 10)] >= 256
        actual_merged = [
            len(vocabulary.pre_tokens(prefix + character)) == 1
            for character in characters[128:]
        ]
        assert [
            hex(code + 128) for code in np.flatnonzero(expected_merged != actual_merged)
        ] == []


def test_join_is_associative_and_matches_merge_for_random_ranks():
    rng = random.Random(6)
    for _ in range(150):
        merged_tokens = {
            bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)
        }
        tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
            sorted(merged_tokens), len(merged_tokens)
        )
        bpe = TreeBpe({token: rank for rank, token in enumerate(tokens)})
        for _ in range(20):
            parts = [bytes(rng.choices(b"aab", k=rng.randint(0, 25))) for _ in range(3)]
            a, b, c = map(bpe.merge, parts)
            expected = bpe.merge(b"".join(parts))
            assert (
                bpe.join(bpe.join(a, b), c)
                == bpe.join(a, bpe.join(b, c))
                == bpe.reduce(b"".join(parts))
                == expected
            )


def test_round_trip_preserves_edge_case_rows(spark):
    ranks_path = get_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    decoded_df = decode_documents(
        encode_documents(create_edge_case_df(spark), ranks_path), ranks_path
    )
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()],
    )
    assert collect_sorted_rows(
        encode_documents(create_documents_df(spark, [(1, None)]), ranks_path)
    ) == [(1, 0, b"")]
    assert collect_sorted_rows(
        decode_documents(
            spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids"), ranks_path
        )
    ) == [(1, b"")]
    assert encode_documents(create_documents_df(spark, []), ranks_path).count() == 0


def test_round_trip_query_matches_tiktoken_on_sample_corpus(spark):
    expected = {}
    for doc_id, text in load_sample_texts("sf0.01").items():
        ids = np.array(
            tiktoken_encoding(MULTILINGUAL_RANKS_FILE).encode_ordinary(text),
            TOKEN_ID_DTYPE,
        )
        expected[doc_id] = (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
    assert collect_by_doc_id(bpe_round_trip(spark, data_dir("sf0.01"))) == expected
