"""Test operator scalability: hot key splitting, temporary table cleanup and task retries."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import near_duplicates, repeats, staging
from lapsewatch.llm.minhash import SimilarityConfig
from lapsewatch.llm.staging import filter_by_ids, merge_spans, staged, stored
from lapsewatch.llm.token_files import TokenFiles
from lapsewatch.runtime import get_shared_dir
from lapsewatch.sources import files
from tests.llm.brute_force import least_reachable
from tests.llm.corpora import make_corpus, collect_sorted
from tests.support import Stopped, get_executed_plan

N_COPIES = 20_000


@pytest.fixture
def unassisted(spark):
    """Return a session without auto-broadcast or partition coalescing. The tables are too small for skew splitting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_key_rows_per_task(df, key):
    return df.groupBy("_metadata.file_name", key).count().agg(F.max("count")).first()[0]


def test_hot_substring_positions_are_distributed_across_tasks(unassisted):
    docs = unassisted.range(0, 3 * N_COPIES, 1, 8).selectExpr(
        "id AS doc_id", "md5(string(id * sign(id % 3))) AS text"
    )
    texts = docs.select(
        repeats._text_key(), F.col("text").cast("binary").alias("bytes")
    )
    positions = repeats._find_candidate_positions(texts, window=32, reach=16)
    assert positions.count() == N_COPIES
    assert max_key_rows_per_task(positions, "route") <= N_COPIES / 4


def test_hot_bucket_members_are_distributed_across_tasks(unassisted):
    docs = unassisted.range(0, N_COPIES, 1, 8).selectExpr(
        "id AS doc_id", "binary('all the same') AS text"
    )
    members = near_duplicates._get_bucket_members(
        stored(near_duplicates._compute_signatures(docs, SimilarityConfig())),
        n_halves=2,
    )
    assert max_key_rows_per_task(members, "bucket") <= N_COPIES / 4


def test_bucket_members_with_different_most_frequent_pivots_stay_connected(spark):
    """Odd and even documents each have nine buckets of their own, and share a tenth."""
    members = spark.range(2000).selectExpr(
        "id AS doc_id", "1 AS weight", "explode(sequence(0, 9)) AS half_no"
    )
    members = members.selectExpr(
        "*", "if(half_no = 0, 0, doc_id % 2) AS pivot", "hash(half_no, pivot) AS bucket"
    )
    assignments = collect_sorted(
        near_duplicates._assign_tiles_by_pivot(members, block_weight=100),
        "doc_id",
        "tile",
    )
    assert (
        len(set(least_reachable(assignments).values())) == 1
        and len(assignments) < 2.1 * 2000
    )


def test_large_component_needs_tiles_only_for_cross_component_pairs(spark):
    columns = [
        "0L AS bucket",
        "0 AS half_no",
        "id AS doc_id",
        "1 AS weight",
        "least(id, 5) AS component",
    ]
    members = spark.range(N_COPIES).selectExpr(*columns)
    assignments = near_duplicates._assign_tiles_across_components(
        members, near_duplicates._plan_bucket_blocks(members, block_weight=100)
    )
    tile_sizes = (
        assignments.groupBy("tile")
        .agg(F.count("*"), F.count_if(F.col("doc_id") < 5))
        .collect()
    )
    assert len(tile_sizes) == N_COPIES / 100 + 1
    assert all(size < 150 and n_singletons == 5 for _, size, n_singletons in tile_sizes)


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_limit(at_scale, monkeypatch, limit, join):
    monkeypatch.setattr(staging, "MAX_BROADCAST_IDS", limit)
    filtered_docs = filter_by_ids(
        make_corpus(at_scale, enumerate("abc")),
        make_corpus(at_scale, [(0, ""), (2, "")]),
    )
    assert join in get_executed_plan(filtered_docs) and collect_sorted(
        filtered_docs, "text"
    ) == [("a",), ("c",)]


def test_staged_deletes_intermediate_tables_and_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    names_before = files.list_names(spark, get_shared_dir(spark))
    original_value = spark.conf.get(config_key)
    result = staged(lambda df: stored(stored(df)))(spark.range(3))
    assert len(files.list_names(spark, get_shared_dir(spark))) == len(names_before) + 1
    assert result.count() == 3 and spark.conf.get(config_key) == original_value


def test_shard_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(Stopped), TokenFiles(str(tmp_path)).create_shard(0) as file:
        file.write(b"half")
        raise Stopped
    assert not list(Path(tmp_path, "shards").glob("*.ids"))
    for _ in range(2):
        with TokenFiles(str(tmp_path)).create_shard(0) as file:
            file.write(b"whole")
    assert [shard.read_bytes() for shard in Path(tmp_path, "shards").glob("*.ids")] == [
        b"whole"
    ]


def test_merged_spans_preserve_coverage_and_are_separated_by_gaps(spark):
    rng = random.Random(1)
    spans = [
        (0, start := rng.randrange(200), start + rng.randint(1, 9)) for _ in range(60)
    ]
    merged = sorted(
        collect_sorted(
            merge_spans(
                spark.createDataFrame(spans, "doc long, start long, end long"), ["doc"]
            )
        )
    )
    coverage = [
        {pos for _, start, end in span_list for pos in range(start, end)}
        for span_list in (spans, merged)
    ]
    assert coverage[0] == coverage[1] and all(
        left[2] < right[1] for left, right in zip(merged, merged[1:])
    )
