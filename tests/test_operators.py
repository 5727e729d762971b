import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, spark_partition_id

from resultframe.operators import joins
from resultframe.operators.components import connected_components
from resultframe.operators.cross_products import sum_cross_products
from resultframe.operators.intervals import expand_ranges
from resultframe.operators.near_texts import generate_candidate_pairs
from resultframe.operators.positions import file_sort_key, with_position
from resultframe.operators.sequences import apply_over_ordered_groups
from resultframe.quality.identity import find_similar_names
from resultframe.session import create_local_df
from tests.support.made_up import make_record


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sixteen_tasks(spark):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, sixteen_tasks, hot_key):
    skewed_df = spark.range(600_000).selectExpr(
        "id", f"if(id < 200000, {hot_key}, id div 4) AS key"
    )
    lookup_df = (
        spark.range(150_000)
        .groupBy(col("id").cast("int").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert (
        max_partition_fraction(
            skewed_df.join(lookup_df, "key", "left").filter(
                "value IS NULL OR value >= 0"
            )
        )
        > 1 / 3
    )
    assert max_partition_fraction(joined_df) < 0.15
    assert joined_df.count() == joined_df.filter("key <=> value").count() == 600_000


def test_with_position_spreads_large_group_across_partitions(spark, sixteen_tasks):
    numbered_df = with_position(
        spark.range(200_000).withColumn("group", lit(1)),
        "position",
        [desc("id")],
        ["group"],
    )
    assert max_partition_fraction(numbered_df) < 0.15
    assert numbered_df.filter("position = 199999 - id").count() == 200_000


def test_prefix_sum_spreads_large_group_across_partitions(spark, sixteen_tasks):
    def count_preceding_rows(df, group):
        return group.sum_before(df, "n_earlier", lit(1))

    counted_df = apply_over_ordered_groups(
        spark.range(200_000).withColumn("key", col("id") * 0),
        ["key"],
        ["id"],
        count_preceding_rows,
    )
    assert max_partition_fraction(counted_df) < 0.1
    assert counted_df.filter("n_earlier = id").count() == 200_000


def test_table_is_broadcast_only_within_row_and_byte_limits(spark, monkeypatch):
    assert joins.broadcast_if_small(spark.range(10), max_rows=10).count() == 10
    assert joins.broadcast_if_small(spark.range(11), max_rows=10) is None
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 50)
    assert joins.broadcast_if_small(spark.range(10)) is None


def test_file_sort_key_handles_counters_wider_than_zero_padding(spark):
    counters = [
        ("00002", "000"),
        ("00002", "999"),
        ("00002", "1000"),
        ("99999", "000"),
        ("100000", "000"),
    ]
    paths = [
        f"file:/a/part-{task}-1b-c7-c12e.c{count}.snappy.parquet"
        for task, count in counters
    ]
    reversed_df = create_local_df(
        spark, "name string", [(path,) for path in reversed(paths)]
    )
    assert [
        row.name for row in reversed_df.orderBy(file_sort_key(col("name"))).collect()
    ] == paths


def test_expand_ranges_spreads_large_range_across_partitions(spark, sixteen_tasks):
    max_long = 2**63 - 1
    expanded_df = expand_ranges(
        create_local_df(
            spark, "low long, high long", [(max_long - 2_999_999, max_long)]
        ),
        "low",
        "high",
        "n",
    )
    assert collect_sorted_tuples(
        expanded_df.agg(F.count("*"), count_distinct("n"), F.max("n"))
    ) == [(3_000_000, 3_000_000, max_long)]
    assert max_partition_fraction(expanded_df) < 0.15


def test_connected_components_handles_long_chains_and_star_graph(spark):
    nodes = random.Random(2).sample(range(400), 400)
    chain = nodes[:200]
    other_chain = nodes[200:300]
    star = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(other_chain, other_chain[1:]),
        *((star[0], node) for node in star[1:]),
    ]
    edges_df = create_local_df(
        spark, "node int, parent int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (chain, other_chain, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(expected)


def test_common_name_prefix_alone_does_not_generate_candidate_pairs(spark):
    texts_df = spark.range(3_000).selectExpr(
        "id",
        "1 AS group",
        "concat('A VERY COMMON NAME', left(md5(string(id)), 18)) AS text",
    )
    assert (
        max(
            Counter(
                row.id_a for row in generate_candidate_pairs(texts_df).collect()
            ).values(),
            default=0,
        )
        <= 2
    )


def test_sum_cross_products_avoids_dense_matrix_of_all_codes(spark):
    entries_expr = "transform(array(id + 1, id), n -> named_struct('code', lpad(n, 6, '0'), 'x', n)) AS entries"
    sums_df = sum_cross_products(
        spark.range(100_000, numPartitions=1).selectExpr(entries_expr),
        ab=("x", "x"),
        a=("x", "one"),
    )
    assert sums_df.count() == 200_001
    assert sorted(sums_df.filter("code_a = '000007'").drop("code_a").collect()) == [
        ("000007", 98, 14),
        ("000008", 56, 7),
    ]


def test_broadcast_checks_size_of_variable_width_rows_before_collecting(
    spark, monkeypatch
):
    wide_df = spark.range(3).selectExpr(
        "id", "array_repeat('made-up name', 1000) AS names"
    )
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 20_000)
    monkeypatch.setattr(type(wide_df), "toArrow", None)
    assert joins.broadcast_if_small(wide_df) is None
    assert joins.broadcast_if_small(wide_df.limit(1)).count() == 1
