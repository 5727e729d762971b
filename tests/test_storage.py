import json
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from resultframe.session import create_local_df
from resultframe.storage import output, scratch
from resultframe.storage.loaded_table import MergeTable
from resultframe.storage.table_set import TableSet
from tests.support.made_up import mark, make_record


def make_failing_df(spark):
    return spark.range(4).select(
        when(col("id") < 3, col("id"))
        .otherwise(raise_error("made-up fault"))
        .alias("id")
    )


def test_publish_replaces_all_tables_atomically(spark, tmp_path):
    TableSet(spark, tmp_path).publish({"a": spark.range(5), "b": spark.range(5)})
    store = TableSet(spark, tmp_path).publish({"a": spark.range(2)})
    assert store.read("a").count() == 2
    assert list(store.published()["tables"]) == ["a"]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    store = TableSet(spark, tmp_path)
    with pytest.raises(Exception, match="made-up fault"):
        store.publish({"a": spark.range(1), "b": make_failing_df(spark)})
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": spark.range(5)})
    with pytest.raises(Exception, match="made-up fault"):
        store.publish({"a": spark.range(1), "b": make_failing_df(spark)})
    assert store.read("a").count() == 5


def test_cleanup_deletes_only_superseded_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    def publish(**options) -> Path:
        return Path(
            TableSet(spark, tmp_path)
            .publish({"a": spark.range(1)}, **options)
            .path_of("a")
        )

    (tmp_path / "notes.txt").write_text("not ours")
    previous_run_path = publish()
    monkeypatch.setattr(output, "_MADE_IN_THIS_RUN", defaultdict(set))
    version_paths = [publish(keep_replaced=True) for _ in range(4)]
    assert [path.exists() for path in version_paths] == [False, False, True, True]
    assert TableSet(spark, tmp_path).superseded() == [
        str(previous_run_path.parent),
        str(version_paths[2].parent),
    ]
    assert publish().exists() and not any(path.exists() for path in version_paths)
    assert previous_run_path.exists() and (tmp_path / "notes.txt").exists()


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    store = TableSet(spark, tmp_path)
    base_version = store.current()
    TableSet(spark, tmp_path).publish({"a": spark.range(1)})
    with pytest.raises(RuntimeError, match="another writer"):
        store.commit(base_version, [])


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        'say "x"',
        '"',
        "a,b",
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        "#no comment",
        "é\U0001f600",
        "null",
    ]
    rows = [(value, other) for value in values for other in (value, None, "z")]
    input_df = (
        create_local_df(spark, "a string, b string", rows)
        .coalesce(1)
        .toDF("student.name", "odd, name ")
    )
    stored_df = TableSet(spark, tmp_path).publish({"t": input_df}, "csv").read("t")
    assert stored_df.columns == input_df.columns
    assert list(map(tuple, stored_df.collect())) == rows


def test_merge_table_applies_loads_idempotently_and_compacts_parts(spark, tmp_path):
    def open_table():
        return MergeTable(
            spark,
            tmp_path,
            "id long, n long",
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )

    assert open_table().read().isEmpty()
    part_counts = []
    for load_id in [*range(1, 8), 2, 7]:
        open_table().add(
            f"load {load_id}", spark.range(load_id).withColumn("n", lit(1))
        )
        part_counts.append(len(open_table().current()["parts"]))
    assert part_counts == [1, 1, 2, 1, 2, 2, 3, 3, 3]
    assert dict(open_table().read().collect()) == {key: 7 - key for key in range(7)}


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path for path in scratch.staged(spark.range(3)).inputFiles()
    )
    scratch.checkpointed(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_get_scratch_root_raises_on_cluster_without_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
