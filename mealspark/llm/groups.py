"""Shared deduplication helpers for computing and labeling connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.components import connected_components, local_components
from mealspark.distributed.joins import skew_join
from mealspark.distributed.python_tasks import map_batches
from mealspark.distributed.workspace import materialize

_LINKS_PER_TASK = 1_000_000


def compute_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a materialized edge list (``node``, ``other``).

    Each task first contracts its partition of about a million edges into star graphs. This preserves connectivity
    and leaves fewer edges and shorter paths for the distributed iterations that follow.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "other": nodes[local_components(len(nodes), *indices.reshape(2, -1))],
            }
        )

    partitioned = edges.select("node", "other").repartition(
        1 + edges.count() // _LINKS_PER_TASK
    )
    return materialize(
        connected_components(
            map_batches(partitioned, contract_partition, partitioned.schema)
        ),
        "components",
    )


def with_group_minimum(
    nodes: DataFrame, components: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum of ``input_col`` over each node's component.

    ``nodes`` has one row per ``node``, and ``components`` maps some of them to a ``component``. A node without a
    component gets its own value.
    """
    members = components.join(nodes.select("node", input_col), "node")
    component_minima = members.groupBy("component").agg(
        F.min(input_col).alias(output_col)
    )
    node_minima = skew_join(
        components, component_minima, ["component"], "inner"
    ).select("node", output_col)
    return nodes.join(node_minima, "node", "left").withColumn(
        output_col, F.coalesce(output_col, input_col)
    )
