"""Tests for ordering, connected components and the shared directory, checked against single-machine results."""

import random
import tracemalloc
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mealspark.distributed.box_grid import explode_nearby_cells, grid_cell
from mealspark.distributed.components import connected_components
from mealspark.distributed.ordering import add_row_numbers, add_running_totals
from mealspark.distributed.python_tasks import map_records
from mealspark.distributed.workspace import (
    collect_bounded,
    materialize,
    new_temp_path,
    get_shared_dir,
    materialize_with_cleanup,
)
from mealspark.functions.geometry import bounding_box, box_iou
from mealspark.schemas import LONG, POLYGON, STRING, record
from mealspark.sources.tables import create_local_df
from tests.builders import make_rectangle
from tests.comparison import assert_rows_equal


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    keys = random.Random(0).sample(range(-(10**17), 10**17), 1000)
    numbered_df = add_row_numbers(
        create_local_df(spark, ({"key": key} for key in keys), record(key=LONG)),
        [F.desc("key")],
        "n",
    )
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_rows_equal(
        numbered_df, [(key, n) for n, key in enumerate(sorted(keys, reverse=True), 1)]
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, many_ranges):
    numbered_df = add_row_numbers(
        spark.range(1000).repartition(4), [F.hash("id"), "id"], "n"
    )
    rows_before = numbered_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(numbered_df.select("*"), rows_before)


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "n").collect() == []


def test_running_totals_handle_skewed_group_across_range_partitions(spark, many_ranges):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None] * 3 + list("abc")
    rows = [
        (rng.choice(groups), position, rng.randint(-5, 9)) for position in range(900)
    ]
    group_totals, expected = defaultdict(int), []
    for group, position, amount in rows:
        group_totals[group] += amount
        expected.append((group, position, amount, group_totals[group]))
    schema = record(group=STRING, position=LONG, amount=LONG)
    df = create_local_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)
    totals_df = add_running_totals(
        df, ["group"], ["position"], {"sum": F.col("amount")}
    )
    assert_rows_equal(totals_df, [(*row, group_totals[row[0]]) for row in expected])


def test_connected_components_handle_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (700, 701),
        (701, 700),
        (900, 900),
    ]
    edges_df = create_local_df(
        spark,
        ({"node": a, "other": b} for a, b in edges),
        record(node=LONG, other=LONG),
    )
    expected = [(node, 0) for node in chain] + [
        (node, 200) for node in [500, *range(200, 300)]
    ]
    assert_rows_equal(
        connected_components(edges_df), [*expected, (700, 700), (701, 700)]
    )


def test_grid_finds_all_box_pairs_with_iou_at_least_half(spark):
    rng = random.Random(0)
    pairs = []
    for _ in range(3000):
        width, height = (
            2 ** rng.choice([rng.randint(-3, 16), rng.uniform(-3, 16)]) for _ in "xy"
        )
        x = rng.randint(-4, 4) * width / 2
        y = rng.uniform(-1e5, 1e5)
        shift, scale = rng.choice(
            [(0, 2), (-1, 2), (0.5, 0.5), (1 / 3, 1), (-0.2, rng.uniform(0.6, 2))]
        )
        other_box = make_rectangle(x + shift * width, y, scale * width, height)
        pairs.append({"a": make_rectangle(x, y, width, height), "b": other_box})
    boxes_df = create_local_df(spark, pairs, record(a=POLYGON, b=POLYGON))
    boxes_df = boxes_df.withColumns({side: bounding_box(F.col(side)) for side in "ab"})
    overlapping_df = boxes_df.where(box_iou(F.col("a"), F.col("b")) >= 0.5)
    matched_df = explode_nearby_cells(overlapping_df, F.col("a"), "cell").where(
        F.col("cell") == grid_cell(F.col("b"))
    )
    assert overlapping_df.count() > 1500
    assert_rows_equal(matched_df.drop("cell"), overlapping_df)


def test_map_records_bounds_peak_memory_for_nested_rows(spark):
    def add_peak_memory(rows):
        # Arrow imports pandas on its first conversion. Trigger that now to exclude it from the measurement.
        pa.array([0])
        tracemalloc.start()
        for row in rows:
            yield {**row, "peak": tracemalloc.get_traced_memory()[1]}
        tracemalloc.stop()

    polygon = F.array_repeat(
        F.struct(F.col("id").cast("double").alias("x"), F.lit(0.5).alias("y")), 500
    )
    polygons_df = spark.range(400, numPartitions=1).withColumn("polygon", polygon)
    result_df = materialize(
        map_records(
            polygons_df, add_peak_memory, record(id=LONG, polygon=POLYGON, peak=LONG)
        ),
        "trial",
    )
    assert_rows_equal(
        result_df.select("id", F.col("polygon") == polygon),
        [(i, True) for i in range(400)],
    )
    assert result_df.agg(F.max("peak")).first()[0] < 16 * 2**20


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_temp_path(spark, "trial").startswith(f"{checkpoint_dir}/trial-")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "trial").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_materialize_with_cleanup_removes_intermediate_data(spark):
    input_df = materialize(spark.range(4), "input")
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    conf_before = spark.conf.getAll
    result_df = materialize_with_cleanup(
        spark,
        lambda: materialize(input_df.where("id > 0"), "step").where("id < 3"),
        "outcome",
    )
    assert_rows_equal(result_df, [(1,), (2,)])
    assert (
        len(set(shared_dir.iterdir()) ^ paths_before) == 1
        and spark.conf.getAll == conf_before
    )
