import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from earshot.llm import queries, training_order
from earshot.llm.kernels.feistel import permute
from earshot.llm.training_order import ShardLayout, read_sequences, write_shards
from tests.llm.corpus import with_extra_columns

SEPARATOR = 65_535
LAYOUT = ShardLayout(SEPARATOR, sequence_length=16, sequences_per_shard=25, n_waves=2)


def generate_token_lists() -> list[list[int]]:
    rng = random.Random(1)
    lengths = [*(rng.randint(1, 40) for _ in range(50)), 15, 16, 1_500]
    return [rng.choices(range(SEPARATOR), k=n) for n in lengths] + [[10, 13, 0]] * 2


def create_encoded_df(spark, token_lists: list):
    rows = [
        (len(token_ids) % 7 or None, np.array(token_ids, "<u2").tobytes())
        for token_ids in token_lists
    ]
    df = spark.createDataFrame(
        [*rows, (8, None), (9, b"")], "doc_id BIGINT, token_ids BINARY"
    )
    return with_extra_columns(df, "slot", "shard", "block", "data")


def shard_bytes(output_dir: Path) -> list[bytes]:
    files = {
        int(file.parent.name[6:]): file
        for file in output_dir.glob("wave-*/shard=*/part-*")
    }
    return [files[shard].read_bytes() for shard in range(len(files))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    indices = np.arange(size)
    slots = permute(indices, size, seed=-7)
    assert (np.sort(slots) == indices).all()
    assert (permute(slots, size, -7, inverse=True) == indices).all()
    if size >= 1_000:
        assert abs(np.corrcoef(indices, slots)[0, 1]) < 0.1
        assert (slots == permute(indices, size, seed=8)).mean() < 0.01


def test_shards_store_all_documents_in_fixed_size_records(spark, tmp_path):
    write_shards(
        create_encoded_df(spark, generate_token_lists()), str(tmp_path), LAYOUT
    )
    records = read_sequences(spark, str(tmp_path)).orderBy("sequence").collect()
    assert sorted(record.slot for record in records) == list(range(len(records)))

    shards = shard_bytes(tmp_path)
    for record in records:
        shard, offset = LAYOUT.locate(record.slot)
        expected = (
            record.token_ids + zlib.crc32(record.token_ids).to_bytes(4) + b"SEQ\n"
        )
        assert (
            shards[shard][offset : offset + LAYOUT.stride] == expected
            and record.is_intact
        )

    token_stream = np.frombuffer(
        b"".join(record.token_ids for record in records), "<u2"
    )
    parts = np.split(token_stream, np.flatnonzero(token_stream == SEPARATOR) + 1)
    assert sorted(part[:-1].tolist() for part in parts if len(part) > 1) == sorted(
        generate_token_lists()
    )
    resumed_df = read_sequences(spark, str(tmp_path), start_slot=60)
    assert sorted(row.slot for row in resumed_df.collect()) == list(
        range(60, len(records))
    )


def test_resumed_write_is_byte_identical_with_different_partitioning(
    spark, tmp_path, configure, monkeypatch
):
    encoded_df = create_encoded_df(spark, generate_token_lists())
    baseline_dir = tmp_path / "whole"
    interrupted_dir = tmp_path / "stopped"
    write_shards(encoded_df, str(baseline_dir), LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        remaining_calls = [training_order._records]
        patch.setattr(
            training_order, "_records", lambda *args: remaining_calls.pop()(*args)
        )
        write_shards(encoded_df, str(interrupted_dir), LAYOUT)
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_sequences(spark, str(interrupted_dir))

    configure({"spark.sql.shuffle.partitions": 3})
    write_shards(encoded_df.repartition(5), str(interrupted_dir), LAYOUT)
    assert (
        shard_bytes(interrupted_dir) == shard_bytes(baseline_dir)
        and len(list(interrupted_dir.glob("wave-*"))) == 2
    )
    with pytest.raises(ValueError, match="other documents"):
        write_shards(
            create_encoded_df(spark, generate_token_lists()[1:]),
            str(interrupted_dir),
            LAYOUT,
        )


def test_input_without_tokens_writes_no_records(spark, tmp_path):
    write_shards(
        create_encoded_df(spark, []), str(tmp_path), replace(LAYOUT, n_waves=1)
    )
    assert read_sequences(spark, str(tmp_path)).collect() == []


def test_report_has_expected_records_on_sample_data(spark, small_dir):
    total_tokens = sum(
        row.n_tokens + 1 for row in queries.token_round_trip(spark, small_dir).collect()
    )
    records = queries.training_shards(spark, small_dir).collect()
    assert len(records) == -(-total_tokens // 2_048) and all(
        record.is_intact for record in records
    )
