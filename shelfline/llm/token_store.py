"""Binary storage for a tokenised corpus, with random access to tokens by position.

    <folder>/tokens/*.dac   concatenated segments, each: i64 doc_ids, i64 token offsets, codes
    <folder>/manifest/      Parquet, one row per segment: file, offset, document and token counts

Codes use the format of :mod:`shelfline.llm.direct_codes`. Each task attempt writes a uniquely named
file, and only successful attempts are recorded in the manifest, which is written last. A lost
executor therefore leaves at most an orphaned file that is never read. ``folder`` must be on a file
system accessible to both Hadoop and Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm.batches import (
    Columns,
    binary_array,
    map_partitions,
    sizes_to_offsets,
    slice_batches,
)
from shelfline.llm.corpus import select_documents
from shelfline.llm.direct_codes import DirectCodes, encode_codes
from shelfline.llm.vocabulary import TOKEN_ID_DTYPE, WordEncoder
from shelfline.operators.ranking import with_running_totals
from shelfline.sources.folders import Folder, ScratchWorkspace

SEGMENT_BYTES = 4 << 20

_SEGMENT_SCHEMA = (
    "file string, offset bigint, first_doc_id bigint, n_docs bigint, n_tokens bigint"
)
# Positions are matched to segments with an equi-join on blocks of this many tokens.
_BLOCK_TOKENS = 1 << 20

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class TokenStore:
    """Token ids of all documents in ascending ``doc_id`` order, each document terminated by an end id."""

    def __init__(self, folder: Folder) -> None:
        self._manifest = folder / "manifest"
        self._files = folder / "tokens"

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int = 0,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> TokenStore:
        """Encode ``docs`` with a Hugging Face tokenizer file, in segments of about ``segment_bytes`` of text.

        No special tokens are added. A null or empty text is stored as just ``end_id``, and an empty
        table produces an empty store. Null and duplicate ids are handled as in
        :func:`shelfline.llm.corpus.deduplicate_by_id`. A completed store is never overwritten, and a
        folder that Arrow cannot access is rejected before any text is read.
        """
        if self._manifest.exists():
            raise FileExistsError(f"{self._manifest.path} belongs to an earlier store")
        spark = docs.sparkSession
        tokens_uri = _check_arrow_access(self._files.create().uri)
        encoder = spark.sparkContext.broadcast(
            HuggingFaceEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        )
        sorted_docs = (
            select_documents(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        write_partition = partial(
            _write_file, tokens_uri, encoder, end_id, segment_bytes
        )
        with ScratchWorkspace(spark, "token-store") as workspace:
            segments = workspace.store(
                map_partitions(sorted_docs, write_partition, _SEGMENT_SCHEMA),
                "segments",
            )
            with_totals = with_running_totals(
                segments, [], [F.col("first_doc_id")], "n_tokens"
            )
            with_totals.selectExpr(
                *segments.columns, "running_total - n_tokens AS start"
            ).write.parquet(self._manifest.path)
        return self

    def segments(self) -> DataFrame:
        return self._manifest.spark.read.schema(
            f"{_SEGMENT_SCHEMA}, start bigint"
        ).parquet(self._manifest.path)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` position in the store, ``n_tokens`` and packed ``ids``."""
        # Repartition explicitly: the manifest is tiny relative to the data it indexes, so Spark must not size tasks by it.
        num_partitions = int(
            self._manifest.spark.conf.get("spark.sql.shuffle.partitions")
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        segments = self.segments().repartition(num_partitions, "first_doc_id")
        return map_partitions(
            segments, partial(_read_documents, self._files.uri), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct in-range ``position``, without decoding neighbouring tokens."""
        blocks = F.expr(
            f"explode(sequence(start DIV {_BLOCK_TOKENS}, (start + n_tokens - 1) DIV {_BLOCK_TOKENS}))"
        )
        requested_positions = positions.selectExpr(
            "bigint(position) AS position", f"position DIV {_BLOCK_TOKENS} AS block"
        )
        matched_positions = (
            requested_positions.distinct()
            .join(self.segments().withColumn("block", blocks), "block")
            .filter("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
        )
        return map_partitions(
            matched_positions,
            partial(_read_tokens, self._files.uri),
            "position bigint, token_id bigint",
        )


class HuggingFaceEncoder:
    """Wraps a Hugging Face tokenizer, encoding each distinct word only once where that is safe.

    It is safe for a plain byte-level BPE, on texts that contain none of its added tokens. All
    other texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._splits_at_seams = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not any(
                config.get(step) for step in ("normalizer", "truncation", "padding")
            )
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        needs_full_encode = np.full(len(texts), not self._splits_at_seams)
        if self._added:
            needs_full_encode |= pc.match_substring_regex(texts, self._added).to_numpy(
                zero_copy_only=False
            )
        ids, offsets = self._words.encode(pc.if_else(needs_full_encode, "", texts))
        encoded = [ids[start:end] for start, end in pairwise(offsets.tolist())]
        for index in np.flatnonzero(needs_full_encode):
            encoding = self._tokenizer.encode(
                texts[index].as_py(), add_special_tokens=False
            )
            encoded[index] = np.array(encoding.ids, TOKEN_ID_DTYPE)
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Call the tokenizer's model directly, since the full pipeline spends more time on offsets than on merges."""
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        packed = []
        for word in words:
            if word.decode().removeprefix(" ").isalpha():
                tokens = tokenize(
                    codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)[0]
                )
            else:
                tokens = [
                    token
                    for pre_token, _ in pre_tokenize(word.decode())
                    for token in tokenize(pre_token)
                ]
            packed.append(
                struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            )
        return packed

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._encode_words)


def _write_file(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition to one file and yield its segment metadata once the file is closed."""
    slices = slice_batches(batches, slice_bytes=segment_bytes)
    if (first_slice := next(slices, None)) is None:
        return
    file_name = f"{first_slice['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.dac"
    segments = []
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    file_system, path = _reach(folder)
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for batch in chain([first_slice], slices):
            doc_ids, encoded = batch["doc_id"].to_numpy(), encoder.value.encode(
                batch["text"]
            )
            offsets = sizes_to_offsets([len(ids) + 1 for ids in encoded])
            segments.append(
                (file_name, file.tell(), doc_ids[0], len(doc_ids), offsets[-1])
            )
            file.write(np.concatenate([doc_ids, offsets]).astype("<i8").tobytes())
            file.write(
                encode_codes(
                    np.concatenate(
                        [chunk for ids in encoded for chunk in (ids, end_token)]
                    )
                )
            )
    yield [list(column) for column in zip(*segments)]


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system, path = _reach(folder)
    for segment in _iter_rows(batches):
        with file_system.open_input_file(f"{path}/{segment['file']}") as file:
            directory = np.frombuffer(
                file.read_at(_directory_bytes(segment), segment["offset"]), "<i8"
            )
            codes = _open_segment_codes(file, segment)
            ids = codes.between(0, len(codes))
        doc_ids, offsets = np.split(directory, [segment["n_docs"]])
        yield doc_ids, segment["start"] + offsets[:-1], np.diff(offsets), binary_array(
            ids, offsets
        )


def _read_tokens(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    file_system, path = _reach(folder)
    for _, rows in groupby(_iter_rows(batches), itemgetter("start")):
        segment = next(rows)
        positions = [segment["position"], *map(itemgetter("position"), rows)]
        with file_system.open_input_file(f"{path}/{segment['file']}") as file:
            codes = _open_segment_codes(file, segment)
            yield positions, [
                codes[position - segment["start"]] for position in positions
            ]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _directory_bytes(segment: dict) -> int:
    return 8 * (2 * segment["n_docs"] + 1)


def _open_segment_codes(file: pa.NativeFile, segment: dict) -> DirectCodes:
    base_offset = segment["offset"] + _directory_bytes(segment)
    return DirectCodes(lambda offset, size: file.read_at(size, base_offset + offset))


def _check_arrow_access(uri: str) -> str:
    """Check that Arrow, with its own schemes and credentials, can access a folder Hadoop created; return ``uri``."""
    error_message = f"Arrow cannot reach {uri}; token files need a shared mount, HDFS, S3 or GCS that it has access to"
    try:
        file_system, path = _reach(uri)
        file_info = file_system.get_file_info(path)
    except (OSError, pa.ArrowException) as error:
        raise OSError(error_message) from error
    if file_info.type != FileType.Directory:
        raise OSError(error_message)
    return uri


def _reach(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
