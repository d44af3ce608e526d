import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_sentence,
    read_texts_by_id,
)
from tests.support import bag, collect_dicts
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.sharding import assign_shards, plan_shards, write_shards


def assert_balanced(assignments: list[dict], shards: int) -> None:
    sizes = [row["size"] for row in assignments]
    mean_shard_size = sum(sizes) / shards
    for shard in range(shards):
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_shard_size) <= max(
            [*sizes, mean_shard_size / 64]
        )
    assert {row["shard"] for row in assignments} <= set(range(shards))


def test_shards_are_balanced_and_colocate_small_duplicate_groups(spark, data_dir):
    assignments = collect_dicts(balanced_shards(spark, data_dir))
    texts = read_texts_by_id(data_dir)
    assert_balanced(assignments, 16)
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    groups = defaultdict(list)
    max_doc_size = max(row["size"] for row in assignments)
    for row in assignments:
        groups[texts[row["doc_id"]]].append(row)
    small_groups = [
        group
        for group in groups.values()
        if sum(row["size"] for row in group) <= max_doc_size
    ]
    assert all(len({row["shard"] for row in group}) == 1 for group in small_groups)


def test_skewed_duplicate_group_is_split_across_shards(spark):
    rng = random.Random(3)
    common_text = random_sentence(rng, 9)
    input_df = documents(
        spark,
        [(n, random_sentence(rng, 9) if n % 3 else common_text) for n in range(30_000)],
    )
    assignments = collect_dicts(
        assign_shards(input_df, plan_shards(input_df, 8)).select(
            "text", "size", "shard", "slot"
        )
    )
    assert_balanced(assignments, 8)
    assert len({row["shard"] for row in assignments if row["text"] == common_text}) > 1


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(1, "same")] * 50, []],
    ids=["odd", "identical", "empty"],
)
def test_assigns_each_row_a_unique_shard_slot(spark, rows):
    input_df = documents(spark, rows)
    sharded_df = assign_shards(input_df, plan_shards(input_df, 4))
    assert bag(sharded_df.drop("size", "shard", "slot")) == bag(
        input_df.drop("size", "shard")
    )
    shard_slots = bag(sharded_df.select("shard", "slot"))
    rows_per_shard = Counter(shard for shard, _ in shard_slots.elements())
    assert shard_slots == Counter(
        (shard, slot)
        for shard, count in rows_per_shard.items()
        for slot in range(count)
    )


def test_written_shards_contain_all_documents_in_slot_order(spark, data_dir, tmp_path):
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_shards(input_df, str(tmp_path / "shards"), 3)
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")).select(*input_df.columns)
    ) == bag(input_df)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
