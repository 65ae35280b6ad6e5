"""Byte-level byte-pair encoding and decoding.

A token never reaches across a border between a word and white space, or between a letter and a punctuation mark, so any two
pre-tokenisations of a text agree from the first such border on. Long texts are therefore cut into overlapping chunks that are pre-tokenised in
parallel; each chunk answers for what lies between its first border and the next chunk's first border, where the two
meet. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as in the pattern.
SPACE = "\t-\r \x85\xa0  -     　"
#: Letters and marks of common scripts, which all Unicode versions class alike. No token holds a letter and a mark behind it.
LETTERS = r"A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
MARKS = r"!-/:-@\[-`{-~\u3001\u3002\u300c\u300d\uff01\uff0c\uff1a\uff1b\uff1f"
BEFORE_BORDER = f"(?<=[^{SPACE}])(?=[{SPACE}])|(?<=[{LETTERS}])(?=[{MARKS}])"
BORDER = re.compile(BEFORE_BORDER)

#: Characters of a chunk of a long text, and the longest stretch without a border in a text that is cut.
CHUNK = 1 << 16
LONGEST_STRETCH = 1 << 12
ENCODED = "doc_id long, n_tokens long, ids binary"


@lru_cache(maxsize=1)
def tokens(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a file of token ranks."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def own_part(chunk: str, number: int) -> str:
    """The part that a chunk answers for. Chunks after the first begin with the last character before them."""
    border = BORDER.search(chunk)
    start = 0 if not number else border.start() if border else len(chunk)
    end = BORDER.search(chunk, CHUNK + (number > 0))
    return chunk[start : end.start() if end else None]


def vocabulary_of(docs: DataFrame, ranks: str):
    with open(ranks, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks: str, column: str = "text") -> DataFrame:
    """doc_id, n_tokens and ids of each document; ids are packed little-endian unsigned 32-bit integers.

    `ranks` is the path of a file of token ranks. Special tokens are ordinary text. A null text counts as empty and
    has no tokens. Other columns of `docs` are ignored. A text with a stretch of `LONGEST_STRETCH` characters without a border,
    such as a very long line of dashes, is encoded in one piece.
    """
    vocabulary = vocabulary_of(docs, ranks)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens(vocabulary.value)
        for batch in small_batches(batches):
            numbers = batch.column("chunk").to_pylist()
            texts = [own_part(t or "", n) if n is not None else t or "" for t, n in zip(batch.column("text").to_pylist(), numbers)]
            ids = [np.array(encoding.encode_ordinary(text), "<u4").tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), batch.column("chunk"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "digest", "chunk", "n_tokens", "ids"],
            )

    docs = docs.select("doc_id", F.col(column).alias("text"))
    longest = F.array_max(F.transform(F.split("text", BEFORE_BORDER), F.length))
    cut = F.when(F.length("text") > CHUNK, longest < LONGEST_STRETCH).otherwise(False)
    whole = docs.where(~cut).select("doc_id", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("int").alias("chunk"), "text")
    size = F.lit(CHUNK + 2 * LONGEST_STRETCH + 2)
    chunks = docs.where(cut).select("doc_id", F.sha2("text", 256).alias("digest"), "text", F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / CHUNK).cast("int"))).alias("chunk"))
    chunks = chunks.select("doc_id", "digest", "chunk", F.substring("text", F.greatest(F.col("chunk") * CHUNK, F.lit(1)), size).alias("text"))
    schema = "doc_id long, digest string, chunk int, n_tokens long, ids binary"
    # Rows with equal id and text have equal chunks: these are joined once, and the result is repeated for each row.
    parts = F.array_sort(F.collect_set(F.struct("chunk", F.hex("ids").alias("ids"))))
    stitched = chunks.repartition("doc_id", "digest", "chunk").mapInArrow(encoded, schema).groupBy("doc_id", "digest").agg(
        F.count_if(F.col("chunk") == 0).cast("int").alias("rows"), F.unhex(F.array_join(F.transform(parts, lambda p: p.ids), "")).alias("ids")
    )
    stitched = stitched.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.explode(F.sequence(F.lit(1), "rows")).alias("row"))
    return whole.mapInArrow(encoded, schema).drop("digest", "chunk").unionByName(stitched.drop("row"))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The encoded rows with the decoded UTF-8 bytes in place of a column `decoded`."""
    vocabulary = vocabulary_of(encoded, ranks)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens(vocabulary.value)
        for batch in small_batches(batches, "ids"):
            texts = pa.array([encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    encoded = encoded.select("doc_id", "n_tokens", "ids")
    return encoded.mapInArrow(decoded, f"{ENCODED}, decoded binary")
