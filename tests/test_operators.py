"""Tests for shared utilities: skew handling, storage, the Spark session and the CLI."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carestrata import cli
from carestrata.functions import literals
from carestrata.operators.column_stats import distinct_levels
from carestrata.operators.frames import broadcast_if_small, local_frame
from carestrata.operators.keyed import (
    add_row_numbers,
    compute_salt_counts,
    salted_join,
    shuffle_parallelism,
    top_k_per_key,
)
from carestrata.session import get_shared_dir
from carestrata.sources.keyed_table import KeyedTable
from carestrata.sources.workspace import Workspace
from tests.support import assert_same_rows, read_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN concat('k', id % 997) END AS key"
    return spark.range(0, 30_000, numPartitions=5).selectExpr("id", key_expr)


def test_sql_literals_round_trip(spark):
    strings = [
        "",
        "it's",
        "a\\nb\\",
        "${spark.master}",
        "line\nbreak",
        '"%_',
        "é\U0001f600",
        "\\u0041",
        None,
    ]
    numbers = [0.1, -1e-320, 1.7976931348623157e308, float("-inf"), None]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(literals.text, strings), *map(literals.number, numbers))
            .first()
        )
        == strings + numbers
    )


def test_salted_join_matches_regular_join_and_balances_partitions(spark, skewed):
    lookup_df = local_frame(
        spark,
        [("hot", -1), *((f"k{i}", i) for i in range(500))],
        "key string, value int",
    )
    joined_df = salted_join(skewed, lookup_df.hint("merge"), "key", "id", "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 30_000 / 4
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_salt_counts_are_proportional_to_hot_key_frequency(skewed):
    n_buckets = 2 * shuffle_parallelism(skewed)
    assert sorted(compute_salt_counts(skewed, "key").values()) == pytest.approx(
        [n_buckets / 6, n_buckets / 3], abs=1.1
    )
    assert (
        compute_salt_counts(skewed, "id")
        == compute_salt_counts(skewed.limit(0), "key")
        == {}
    )


def test_top_k_per_key_ranks_across_partitions(skewed):
    top_df = top_k_per_key(skewed, "key", [F.desc("id")], 3).filter("key = 'hot'")
    assert sorted((row.position, row.id) for row in top_df.collect()) == [
        (1, 29_997),
        (2, 29_994),
        (3, 29_991),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(0, 400_000, numPartitions=7).selectExpr(
        "(id * 7919) % 400000 AS rank", "md5(string(id)) AS padding"
    )
    numbered_df = add_row_numbers(df, "rank")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter("position = rank + 1").count() == 400_000


def test_broadcast_if_small_respects_max_rows(spark):
    df = spark.range(6)
    assert broadcast_if_small(df, max_rows=5) is df
    assert broadcast_if_small(df, max_rows=6).collect() == df.collect()


def test_cardinality_limit_is_configurable(spark):
    notes_df = spark.range(20_000).selectExpr("string(id) AS note")
    with pytest.raises(ValueError, match="max_levels=10000"):
        distinct_levels(notes_df, ["note"])
    assert len(distinct_levels(notes_df, ["note"], max_levels=20_000)["note"]) == 20_000


def make_key_value_df(spark, values: dict):
    return local_frame(spark, values.items(), "key int, value string").coalesce(1)


def test_keyed_table_handles_replays_and_incomplete_writes(spark, tmp_path):
    table = KeyedTable(
        Workspace.open(spark, tmp_path), ["key"], make_key_value_df(spark, {}).schema
    )
    expected_states = [{}]
    assert table.read().isEmpty()
    for version in (0, 1, 2, 2, 3, 3, 4):
        changes = {version: "new", 0: f"v{version}"}
        table.upsert(make_key_value_df(spark, changes), version)
        expected_states.append(expected_states[-1] | changes)
        assert sorted(map(tuple, table.read().collect())) == sorted(
            expected_states[-1].items()
        )
    make_key_value_df(spark, {0: "unfinished"}).write.parquet(str(tmp_path / "rows-5"))
    table.folder.write_lines("_pointer_1.json", ['{"version": 5, "par'])
    assert (
        table.next_version() == 5
        and dict(table.read().collect()) == expected_states[-1]
    )


def test_keyed_table_snapshots_only_on_large_upserts_and_bounds_directory_count(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            Workspace.open(spark, tmp_path),
            ["key"],
            make_key_value_df(spark, {}).schema,
            max_changes=2,
        )

    def list_dirs() -> list[str]:
        return sorted(path.name for path in tmp_path.iterdir() if path.is_dir())

    table, expected = open_table(), {}
    for version, n_rows in enumerate([5000, 1, 2, 3, 4, 5, 4000, 1]):
        changes = {key: f"{version} {key**3}" for key in range(n_rows)}
        table.upsert(make_key_value_df(spark, changes), version)
        expected |= changes
        assert len(list_dirs()) <= 4 and any(
            name.startswith("snapshot") for name in list_dirs()
        ) == (version >= 6)
    assert dict(table.read().collect()) == expected and list_dirs() == [
        "rows-7",
        "snapshot-6",
    ]

    reopened_table = open_table()
    for version in (8, 9):
        reopened_table.upsert(make_key_value_df(spark, expected), version)
    assert [path.rpartition("/")[2] for path in reopened_table.replaced_folders()] == [
        "rows-7",
        "snapshot-6",
    ]


def test_stage_is_rebuilt_only_if_incomplete_or_stale(spark, tmp_path):
    stage = Workspace.open(spark, tmp_path)
    builds = []
    for inputs in ("a", "a", "b"):
        stage.run_stage(inputs, lambda _: builds.append(inputs))
    with pytest.raises(ZeroDivisionError):
        stage.run_stage("b", lambda _: 1 / 0, resume=False)
    stage.run_stage("b", lambda _: builds.append("again"))
    assert builds == ["a", "b", "again"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_defaults_to_shared_dir(spark):
    assert Workspace.open(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["sample_patients", awkward_dir, "--size", "7", "--out-dir", str(tmp_path)]
    )
    assert len(read_rows(tmp_path / "results/sample_patients")) == 7
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream_care_plans" in capsys.readouterr().out
