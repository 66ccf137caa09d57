"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The model is written straight from the vocabulary: each token's bytes become one character
per byte, its score is the negative rank, and normalization is the identity. Joining the
adjacent pair with the best score first is then the same as joining by lowest rank. Texts
are cut by the vocabulary's split pattern and every part is encoded on its own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.tables import read_table
from chirpflow.session import ship_package

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct parts whose ids a task remembers.
CACHED_PARTS = 500_000
# One character per byte value, outside the characters that sentencepiece treats specially.
_CHARACTERS = {i: 0x100 + i for i in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, space, rank), in rank order."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def as_characters(data: bytes) -> str:
    """One character per byte."""
    return data.decode("latin-1").translate(_CHARACTERS)


def build_model(tokens: list[bytes]) -> bytes:
    """Serialized sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-float(rank))
    unknown = model.pieces.add(piece="<unk>", score=0.0)  # required; every byte is known
    unknown.type = proto.ModelProto.SentencePiece.UNKNOWN
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one serialized model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        codes = {v: k for k, v in _CHARACTERS.items()}
        self.tokens = [self.pieces.id_to_piece(i).translate(codes).encode("latin-1")
                       for i in range(self.pieces.vocab_size() - 1)]
        self.split = regex.compile(SPLIT)
        self.known = self._whole_tokens()

    def _whole_tokens(self) -> dict[str, bytes]:
        """Parts that are a token themselves keep its id, whatever joins lead to it."""
        known = {}
        for rank, token in enumerate(self.tokens):
            try:
                known[token.decode("utf-8")] = rank.to_bytes(4, "little")
            except UnicodeDecodeError:
                continue  # part of a character: never a whole part
        return known

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for null."""
        parts = self.split.findall(text or "")
        new = [p for p in set(parts) if p not in self.known]
        if new:
            if len(self.known) + len(new) > CACHED_PARTS:
                self.known = self._whole_tokens()
                new = [p for p in set(parts) if p not in self.known]
            found = self.pieces.encode([as_characters(p.encode("utf-8")) for p in new], num_threads=1)
            for part, ids in zip(new, found):
                self.known[part] = np.array(ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that ``encode`` turned into ``ids``."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def share_model(spark: SparkSession, rank_file: str) -> Broadcast:
    """Build the model of a rank file and send it to the executors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(build_model(read_ranks(rank_file)))


def encode_text(model: Broadcast, text: Column | str) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(model.value)
        for texts in batches:
            yield pd.Series([bpe.encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_ids(model: Broadcast, ids: Column | str) -> Column:
    """UTF-8 bytes of a column of token ids."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(model.value)
        for rows in batches:
            yield pd.Series([bpe.decode(i) for i in rows], dtype=object)

    return decode(ids)


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text.

    ``rank_file`` defaults to the vocabulary in the folder that the environment variable
    TOKENIZER_DIR names."""
    model = share_model(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = read_table(spark, folder, "documents").select("doc_id", encode_text(model, "text").alias("ids"))
    return ids.withColumn("decoded", decode_ids(model, "ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
