"""Write token IDs to binary shards in the exact order a training run will read them.

Documents, each followed by a separator, are concatenated in seeded hash order and split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a global slot without a
lookup table, and each range of slots forms one shard. A trainer reads the shards sequentially and
can resume at any slot by computing its offset. The same documents and seed produce byte-identical
output on any cluster.

Each record has a fixed ``stride``: the IDs as little-endian integers, their big-endian CRC-32, and
the bytes ``SEQ\\n``. Shards are written with Spark's text writer, which passes bytes through
unchanged, so they get its commit protocol on every file system, as well as its ``.txt`` suffix.
"""

import re
import uuid
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    floor,
    greatest,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from earshot.llm.kernels.feistel import permute
from earshot.plans.blocks import by_block, get_shuffle_partitions
from earshot.plans.scratch import (
    materialize,
    materialize_with_metrics,
    shuffles_removed_after_use,
    working_data,
)
from earshot.sources.files import Folder
from earshot.sources.published import PublishedTable

_RECORD_END = "SEQ\n"
_CHECKSUM_BYTES = 4
_WAVE_NAME = re.compile(r"wave-(\d+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class ShardLayout:
    """Shard format settings. ``separator_id`` ends each document and pads the last sequence."""

    separator_id: int
    id_bytes: int = 2
    sequence_length: int = 2_048
    sequences_per_shard: int = 2_048
    seed: int = 42
    # Number of write batches. An interruption loses one batch, and only one needs shuffle space.
    n_waves: int = 4

    def __post_init__(self) -> None:
        counts = (self.sequence_length, self.sequences_per_shard, self.n_waves)
        if min(counts) < 1 or not 0 <= self.separator_id < 256**self.id_bytes:
            raise ValueError(f"{self} is not a usable layout")

    @property
    def sequence_bytes(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def stride(self) -> int:
        return self.sequence_bytes + _CHECKSUM_BYTES + len(_RECORD_END)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard containing ``slot`` and the record's byte offset within it."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.stride


def write_shards(encoded: DataFrame, folder: str, layout: ShardLayout) -> None:
    """Write ``token_ids``, packed as ``layout.id_bytes`` bytes per ID, to shards under ``folder``.

    Rows with null or empty IDs are skipped; duplicate rows and rows with a null ``doc_id`` are
    included. Rerunning with the same rows writes only the batches an interrupted run did not
    complete. Raises ``ValueError`` if the folder was written with different rows or another layout.
    """
    spark = encoded.sparkSession
    with working_data(spark), shuffles_removed_after_use(spark):
        token_stream, n_bytes, fingerprint = _concatenate_documents(encoded, layout)
        n_sequences = -(-n_bytes // layout.sequence_bytes)
        manifest = asdict(layout) | {
            "n_sequences": n_sequences,
            "fingerprint": fingerprint,
        }
        manifest_cols = [lit(value).alias(name) for name, value in manifest.items()]
        manifest_df = spark.range(1, numPartitions=1).select(manifest_cols)
        PublishedTable(spark, f"{folder}/manifest").create(manifest_df)
        if _read_manifest(spark, folder) != manifest:
            raise ValueError(
                f"{folder} holds shards of other documents or in another layout"
            )

        n_shards = -(-n_sequences // layout.sequences_per_shard)
        pieces = _split_into_sequences(token_stream, n_sequences, layout)
        completed_batches = _list_completed_batches(spark, folder)
        for batch_id in set(range(layout.n_waves)) - set(completed_batches):
            start_shard, end_shard = (
                n_shards * i // layout.n_waves for i in (batch_id, batch_id + 1)
            )
            batch_pieces = pieces.filter(
                col("shard").between(start_shard, end_shard - 1)
            )
            (
                _records(
                    by_block(batch_pieces, max(end_shard - start_shard, 1), "shard"),
                    layout,
                )
                .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
                .partitionBy("shard")
                .text(
                    f"{folder}/wave-{batch_id}-{uuid.uuid4().hex}", "none", _RECORD_END
                )
            )


def read_sequences(spark: SparkSession, folder: str, start_slot: int = 0) -> DataFrame:
    """Read the records from ``start_slot`` onward, without opening earlier shards.

    Each row has ``slot``, ``shard``, ``byte_offset``, the packed ``token_ids``, ``is_intact``
    (whether the checksum matches) and ``sequence`` (the index before permutation).
    """
    manifest = _read_manifest(spark, folder)
    n_sequences = manifest.pop("n_sequences")
    _ = manifest.pop("fingerprint")
    layout = ShardLayout(**manifest)
    batch_paths = _list_completed_batches(spark, folder)
    if len(batch_paths) < layout.n_waves:
        raise FileNotFoundError(
            f"the shards in {folder} are incomplete; write again to resume"
        )

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    shard = regexp_extract("_metadata.file_path", r"shard=(\d+)/[^/]+$", 1).cast("long")
    last_offset = octet_length("content") - layout.stride
    offsets = explode(sequence(lit(0), last_offset, lit(layout.stride))).alias("offset")
    token_ids = substring("content", col("offset") + 1, layout.sequence_bytes)
    stored_checksum = substring(
        "content", col("offset") + 1 + layout.sequence_bytes, _CHECKSUM_BYTES
    )
    slot = col("shard") * layout.sequences_per_shard + floor(
        col("offset") / layout.stride
    )
    records = (
        reader.load(list(batch_paths.values()))
        .filter(shard >= layout.locate(start_slot)[0])
        .select(shard.alias("shard"), "content", offsets)
        .select(
            slot.alias("slot"),
            "shard",
            col("offset").cast("long").alias("byte_offset"),
            token_ids.alias("token_ids"),
            (_checksum(token_ids) == stored_checksum).alias("is_intact"),
        )
        .filter(col("slot") >= start_slot)
    )
    return records.withColumn(
        "sequence", _permute_column("slot", n_sequences, layout.seed, inverse=True)
    )


def _concatenate_documents(
    encoded: DataFrame, layout: ShardLayout
) -> tuple[DataFrame, int, str]:
    """Return the token stream (``data`` and ``start`` per document), its byte size and fingerprint."""
    n_blocks = get_shuffle_partitions(encoded.sparkSession)
    sort_key = shiftrightunsigned(xxhash64(lit(layout.seed), "doc_id", "token_ids"), 1)
    keyed = encoded.filter(octet_length("token_ids") > 0).select(
        "doc_id",
        sort_key.alias("turn"),
        shiftright(shiftright(sort_key, 32) * n_blocks, 31).alias("block"),
        concat("token_ids", _separator(layout)).alias("data"),
    )
    doc_bytes = octet_length("data")
    block_window = Window.partitionBy("block").orderBy("turn", "doc_id")
    end_offset = F.sum(doc_bytes).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    blocks, n_bytes, fingerprint = materialize_with_metrics(
        by_block(keyed, n_blocks).withColumn("end", end_offset),
        zeroifnull(F.sum(doc_bytes)),
        F.sum(col("turn").cast("decimal(28)")),
    )

    # Blocks are hash ranges, so their count doesn't affect the order. This window has one row per block.
    preceding_bytes = F.sum(F.max("end")).over(Window.orderBy("block")) - F.max("end")
    block_offsets = materialize(
        blocks.groupBy("block").agg(preceding_bytes.alias("origin"))
    )
    start_offset = (col("origin") + col("end") - doc_bytes).alias("start")
    token_stream = blocks.join(broadcast(block_offsets), "block").select(
        "data", start_offset
    )
    return token_stream, n_bytes, str(fingerprint)


def _split_into_sequences(
    token_stream: DataFrame, n_sequences: int, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries and tag each piece with its sequence's slot and shard."""
    sequence_bytes = layout.sequence_bytes
    sequence_ids = expr(
        f"sequence(start DIV {sequence_bytes}, (start + octet_length(data) - 1) DIV {sequence_bytes})"
    )
    piece_offset = greatest(col("sequence") * sequence_bytes - col("start"), lit(0))
    max_piece_bytes = (
        (col("sequence") + 1) * sequence_bytes - col("start") - piece_offset
    )
    piece = substring(
        "data", (piece_offset + 1).cast("int"), max_piece_bytes.cast("int")
    )
    return (
        token_stream.select("*", explode(sequence_ids).alias("sequence"))
        .select("start", "sequence", piece.alias("piece"))
        .withColumn("slot", _permute_column("sequence", n_sequences, layout.seed))
        .withColumn("shard", expr(f"slot DIV {layout.sequences_per_shard}"))
    )


def _records(pieces: DataFrame, layout: ShardLayout) -> DataFrame:
    sorted_pieces = sort_array(collect_list(struct("start", "piece")))["piece"]
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(concatenated, layout.sequence_bytes, _separator(layout)).alias(
        "token_ids"
    )
    record = concat("token_ids", _checksum(col("token_ids"))).cast("string")
    sequences = (
        pieces.groupBy("shard", "slot")
        .agg(padded)
        .sortWithinPartitions("shard", "slot")
    )
    return sequences.select("shard", record.alias("record"))


def _permute_column(column: str, size: int, seed: int, inverse: bool = False) -> Column:
    def permute_batch(indices: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), size, seed, inverse))

    # Marked nondeterministic so the UDF runs only once, after the projection that slices large values.
    return arrow_udf(permute_batch, "long").asNondeterministic()(column)


def _separator(layout: ShardLayout) -> Column:
    return lit(layout.separator_id.to_bytes(layout.id_bytes, "little"))


def _checksum(token_ids: Column) -> Column:
    return unhex(lpad(F.hex(crc32(token_ids)), 2 * _CHECKSUM_BYTES, "0"))


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    return PublishedTable(spark, f"{folder}/manifest").read().first().asDict()


def _list_completed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    root = Folder(spark, folder)
    matches = filter(None, map(_WAVE_NAME.fullmatch, root.names()))
    return {
        int(m[1]): f"{folder}/{m[0]}" for m in matches if root.has(f"{m[0]}/_SUCCESS")
    }
