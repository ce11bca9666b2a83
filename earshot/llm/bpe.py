"""Byte-level BPE encoding and decoding.

Each partition runs its own DuckDB instance. A recursive query joins the token-position rows of its
distinct words to the merge table and merges each word's leftmost lowest-rank pair until none is
left. Decoding is an ordered aggregation. No shuffle is needed. A task holds one bounded batch at a
time, plus a bounded cache of previously encoded words.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.llm.documents import (
    Columns,
    map_partition_column,
    clean_utf8_text,
    with_struct_fields,
)
from earshot.llm.kernels.byte_pairs import (
    BpeCodec,
    TiktokenCodec,
    build_merge_table,
    pack_token_ids,
)
from earshot.llm.kernels.pretokens import character_classes
from earshot.llm.kernels.words import iter_bounded_slices

# Bytes of text whose uncached words are encoded together. Larger batches need fewer queries but
# more memory.
_BATCH_BYTES = 4_000_000

# The vocabulary is broadcast; the largest public ones have a quarter of this many tokens.
_MAX_TOKENS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id, which is also the token's merge rank."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(self.ranks) > _MAX_TOKENS:
            raise ValueError(f"a vocabulary may have at most {_MAX_TOKENS:,} tokens")

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a local file of ``base64-token rank`` lines, by default from ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def first_free_id(self) -> int:
        """The highest token id plus one, usually assigned to the end-of-text token."""
        return max(self.ranks.values()) + 1

    def broadcast(self, spark: SparkSession) -> Broadcast:
        tables = (self.ranks, build_merge_table(self.ranks), character_classes())
        return spark.sparkContext.broadcast(tables)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_bytes: int | None = None,
    round_trip: bool = False,
    compiled: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``n_tokens`` and ``token_ids``.

    Null or empty text has no tokens, and special tokens are not recognised.
    The ids are an array or, with ``id_bytes`` (2 or 4), packed little-endian integers.
    ``round_trip`` also decodes them in the same pass, into the binary column ``decoded``.
    ``compiled`` uses ``tiktoken`` for the merges, which gives the same ids in half the time.
    """
    if id_bytes not in (None, 2, 4) or vocabulary.first_free_id > 256 ** (
        id_bytes or 4
    ):
        raise ValueError(f"the vocabulary's ids can't be packed in {id_bytes} bytes")
    broadcast_tables = vocabulary.broadcast(docs.sparkSession)

    def encode_partition(texts: Iterator[pa.Array]) -> Iterator[Columns]:
        codec = (TiktokenCodec if compiled else BpeCodec)(*broadcast_tables.value)
        for batch in iter_bounded_slices(texts, _BATCH_BYTES):
            for ids in codec.encode(batch):
                yield {
                    "n_tokens": ids.value_lengths(),
                    "token_ids": pack_token_ids(ids, id_bytes) if id_bytes else ids,
                    "decoded": codec.decode(ids) if round_trip else None,
                }

    schema = f"n_tokens BIGINT, token_ids {'BINARY' if id_bytes else 'ARRAY<INT>'}"
    schema += ", decoded BINARY" if round_trip else ""
    return with_struct_fields(
        docs,
        map_partition_column(
            encode_partition, schema, clean_utf8_text().cast("binary")
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` array into the binary column ``decoded``.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    broadcast_tables = vocabulary.broadcast(df.sparkSession)

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        codec = BpeCodec(*broadcast_tables.value)
        return ({"decoded": codec.decode(ids)} for ids in batches)

    ids = col("token_ids").cast("array<int>")
    return with_struct_fields(
        df, map_partition_column(decode_partition, "decoded BINARY", ids)
    )
