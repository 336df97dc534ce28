import random
import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfline.llm.direct_codes import DirectCodes, encode_codes
from shelfline.llm.queries import TOKENIZER, token_files
from shelfline.llm.token_store import HuggingFaceEncoder, TokenStore
from shelfline.llm.vocabulary import TOKEN_ID_DTYPE, get_vocabulary_path
from shelfline.sources.folders import Folder
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    generate_text,
    load_sample_texts,
    generate_edge_case_texts,
)
from tests.support import data_dir, jobs_started, collect_sorted_rows


def expected_store(texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(TOKENIZER))
    start = 0
    rows = {}
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], TOKEN_ID_DTYPE
        )
        rows[doc_id] = doc_id, start, len(token_ids), token_ids.tobytes()
        start += len(token_ids)
    return rows


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("bits", [8, 16, 32])
def test_direct_codes_round_trip_any_range(size, bits):
    rng = random.Random(size)
    values = [rng.getrandbits(rng.randint(1, bits)) for _ in range(size)]
    encoded = encode_codes(np.array(values, TOKEN_ID_DTYPE))
    codes = DirectCodes(lambda offset, count: encoded[offset : offset + count])
    for start, end in [
        (0, size),
        *(sorted(rng.choices(range(size + 1), k=2)) for _ in range(50)),
    ]:
        assert codes.between(start, end).tolist() == values[start:end]
    with pytest.raises(IndexError):
        codes[size]


def test_random_access_reads_few_bytes_and_small_values_encode_compactly():
    values = (
        np.random.default_rng(1)
        .zipf(1.3, 300_000)
        .clip(max=50_000)
        .astype(TOKEN_ID_DTYPE)
    )
    encoded, read_sizes = encode_codes(values), []
    codes = DirectCodes(
        lambda offset, count: read_sizes.append(count)
        or encoded[offset : offset + count]
    )
    assert len(encoded) < 1.5 * len(values)
    for index in np.flatnonzero(values > 4096)[-200:].tolist():
        read_sizes.clear()
        assert codes[index] == values[index]
        assert sum(read_sizes) <= 3 + 2 * (64 + 4)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_hugging_face_full_text_encoding(name):
    texts = [*generate_edge_case_texts(8, 3000), "a  <|endoftext|>b", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    actual = HuggingFaceEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert (
        len(
            Tokenizer.from_file(
                get_vocabulary_path(TOKENIZER)
            ).pre_tokenizer.pre_tokenize_str(" " + letters)
        )
        == 1
    )


def test_store_round_trips_documents_and_individual_tokens(spark, output):
    texts = {
        doc_id: generate_text(doc_id, doc_id % 50)
        for doc_id in random.Random(9).sample(range(-500, 500), 150)
    }
    folder = output / "token store"
    TokenStore(folder).write(
        create_documents_df(spark, texts.items()),
        get_vocabulary_path(TOKENIZER),
        segment_bytes=1500,
    )
    Path(folder.path, "tokens", "left-by-a-lost-executor.dac").write_bytes(
        b"half a file"
    )
    store = TokenStore(folder)
    expected = expected_store(texts)
    assert store.segments().count() > 5
    assert collect_by_doc_id(store.documents()) == expected
    token_stream = np.frombuffer(
        b"".join(row[3] for row in expected.values()), TOKEN_ID_DTYPE
    ).tolist()
    tokens_df = store.tokens_at(
        spark.range(-3, len(token_stream) + 3, 3).toDF("position")
    )
    assert sorted(collect_sorted_rows(tokens_df)) == list(enumerate(token_stream))[::3]
    with pytest.raises(FileExistsError):
        store.write(create_documents_df(spark, []), get_vocabulary_path(TOKENIZER))


@pytest.mark.parametrize(
    "uri", ["viewfs://cluster/tokens", "file:///a/mount/that/only/hadoop/has"]
)
def test_write_rejects_hadoop_only_uri_before_starting_any_job(
    spark, output, monkeypatch, uri
):
    monkeypatch.setattr(Folder, "uri", uri)
    docs_df = create_documents_df(spark, [(1, "some text")])
    with jobs_started(spark) as job_ids, pytest.raises(
        OSError, match="Arrow cannot reach"
    ):
        TokenStore(output).write(docs_df, get_vocabulary_path(TOKENIZER))
    assert job_ids == []


def test_handles_edge_case_rows_and_empty_input(spark, output):
    store = TokenStore(output / "odd").write(
        create_edge_case_df(spark), get_vocabulary_path(TOKENIZER)
    )
    assert collect_by_doc_id(store.documents()) == expected_store(edge_case_documents())
    assert (
        TokenStore(output / "none")
        .write(create_documents_df(spark, []), get_vocabulary_path(TOKENIZER))
        .documents()
        .count()
        == 0
    )


def test_query_matches_reference_on_sample_corpus(spark):
    reference_rows = expected_store(load_sample_texts("sf0.01"))
    expected = {
        doc_id: (*row[:3], zlib.crc32(row[3])) for doc_id, row in reference_rows.items()
    }
    assert collect_by_doc_id(token_files(spark, data_dir("sf0.01"))) == expected
