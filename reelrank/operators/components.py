"""Connected components for graphs with 64-bit integer node ids."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.kernels.union_find import find_roots
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize, scratch_scope


def remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = skew_join(df, mapping.toDF(column, "_moved"), column, "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*df.columns)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``a, b`` to its component's root, ``target``.

    Each iteration contracts the graph by mapping every node to the lowest-hashing node among itself
    and its neighbours. This removes a constant fraction of the nodes, so even a long chain needs
    only O(log n) iterations (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    with scratch_scope(edges.sparkSession) as keep:
        mappings = []
        for iteration in count():
            canonical_edges = edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            )
            edges = materialize(canonical_edges.filter("a != b").distinct())
            if edges.count() <= limits.EDGES_IN_MEMORY.of(edges):
                break
            mappings.append(materialize(_pick_min_hash_neighbours(edges, iteration)))
            edges = remap_nodes(
                remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )

        roots = edges.coalesce(1).mapInArrow(find_roots, "node bigint, target bigint")
        for mapping in reversed(mappings):
            roots = remap_nodes(mapping, "target", materialize(roots))
        return keep(roots)


def _pick_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed_nodes).alias("to")
    )
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("target"))
