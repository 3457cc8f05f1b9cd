"""Groups of near-identical vectors, found by passes that each deal them into other cells.

A pass draws vectors from a sample as pivots, and every vector goes to the cell of the
pivot nearest to it.  Where vectors crowd, so do the pivots, and cells stay small.
Vectors of the same and of neighbouring cells are compared; similar ones meet in some
pass.  Passes go on until several in a row link no groups that were still apart.  How
many that takes depends on the vectors; a pair that no pass brought together is missed.
Equal vectors count as one with copies.

The links inside a group are then counted without comparing all its pairs: vectors
within half the largest angle of the group's mean all link with each other.  Only
those farther out are compared with their group, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.tables import components, map_batches, saved

#: Passes dealt at once, and how many such rounds in a row must find nothing new.
PASSES, QUIET = 4, 2
#: Vectors that a cell and a bucket of cells have on average, and those compared with each other and the next as many.
CELL, BUCKET, STRIP = 256, 2048, 512
#: Numbers in the sample that pivots are drawn from.
SAMPLE = 1 << 22
#: Signs that order the vectors of a cell.
BITS = 30
#: Rows compared in one group of a task.
BLOCK = 2048


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Cells:
    """Cells around pivots in two levels, and where the buckets of cells begin."""
    top: np.ndarray
    low: np.ndarray
    #: Where the lower pivots of each upper one begin.
    starts: np.ndarray
    planes: np.ndarray
    edges: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, total: int, seed: int) -> Cells:
        """Cells for `total` vectors that are spread like those of the sample."""
        rng = np.random.default_rng(seed)
        rows = sample[rng.permutation(len(sample))]
        share = min(1 / CELL * total / len(rows), 1 / 4)
        top = rows[:max(1, round(np.sqrt(share * len(rows))))]
        home = (rows @ top.T).argmax(axis=1)
        own = [np.flatnonzero(home == t) for t in range(len(top))]
        chosen = [x[:max(1, round(share * len(x)))] if len(x) else np.array([t]) for t, x in enumerate(own)]
        cells = cls(top, rows[np.concatenate(chosen)], np.cumsum([0, *map(len, chosen)]),
                    rng.standard_normal((rows.shape[1], BITS)).astype(np.float32), np.zeros(0, np.int64))
        buckets = max(1, min(total // BUCKET, len(rows) // 8))
        cells.edges = np.sort(cells.keys(rows))[np.arange(1, buckets) * len(rows) // buckets]
        return cells

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each vector, followed by on which sides of the pivot it lies."""
        home = (rows @ self.top.T).argmax(axis=1)
        cell = np.zeros(len(rows), np.int64)
        for t in np.unique(home):
            own = np.flatnonzero(home == t)
            cell[own] = self.starts[t] + (rows[own] @ self.low[self.starts[t]:self.starts[t + 1]].T).argmax(axis=1)
        return cell << BITS | ((rows - self.low[cell]) @ self.planes > 0) @ (1 << np.arange(BITS, dtype=np.int64))


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its first member, after linking members a with b."""
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group = group[group]
    return group


def _meetings(nodes: DataFrame, passes: list[Cells], least: float) -> DataFrame:
    """Links (a, b) that join all vectors found similar in some pass, at most one for each vector and pass."""
    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column("vector")).astype(np.float32)
                for n, cells in enumerate(passes):
                    keys = cells.keys(rows)
                    bucket = np.searchsorted(cells.edges, keys, "right")
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), n, np.int32)), pa.array(bucket), pa.array(keys),
                                                      *batch.columns], ["pass", "bucket", "key", *batch.schema.names])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("node", "ascending")])
        rows, node = unit_rows(table.column("vector")), table.column("node").to_numpy()
        group = np.arange(len(rows))
        for at in range(0, len(rows), STRIP):
            a, b = np.nonzero(rows[at:at + STRIP] @ rows[at:at + 2 * STRIP].T >= least)
            group = _unite(group, a + at, b + at)
        linked = group != np.arange(len(rows))
        return pa.table({"a": node[group[linked]], "b": node[linked]})

    vector = nodes.schema["vector"].dataType.simpleString()
    dealt = map_batches(nodes.select("node", "vector"), deal, f"pass int, bucket long, key long, node long, vector {vector}")
    return dealt.groupBy("pass", "bucket").applyInArrow(compare, "a long, b long")


def _groups(nodes: DataFrame, total: int, size: int, least: float) -> DataFrame:
    """Groups (id, component) of `total` vectors of one size, without those that link with nothing."""
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(total)) < max(1, SAMPLE // size)).select("node", "vector").toArrow()
    sample = unit_rows(drawn.sort_by("node").column("vector")).astype(np.float32) if drawn.num_rows else np.eye(1, size, dtype=np.float32)
    groups, quiet = None, 0
    for turn in count():
        passes = [Cells.around(sample, total, turn * PASSES + n) for n in range(PASSES)]
        links = saved(_meetings(nodes, passes, least), "meetings")
        if groups is not None:
            for end in ("a", "b"):
                of = groups.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
                links = links.join(of, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
            links = links.where("of_a <> of_b").select("a", "b")
        if links.isEmpty():
            quiet += 1
            if quiet == QUIET or total <= 2 * STRIP:
                return groups if groups is not None else links.toDF("id", "component")
            continue
        quiet = 0
        groups = saved(components(links if groups is None else links.unionByName(groups.toDF("a", "b"))), "groups")
        if total <= 2 * STRIP:
            return groups


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """Per vector of a group (node, component, vector, copies): n_links with all others of the group."""
    centre = (members.select("component", F.posexplode("unit").alias("axis", "value")).groupBy("component", "axis")
              .agg(F.sum("value").alias("value")).groupBy("component")
              .agg(F.array_sort(F.collect_list(F.struct("axis", "value"))).alias("mean")))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    mean = F.col("mean.value")
    half = float(np.cos(np.arccos(least) / 2)) + 1e-12
    placed = saved(members.join(centre, "component").select(
        "component", "node", "unit", "copies", (dot("unit", mean) >= half * F.sqrt(dot(mean, mean))).alias("inner")), "members")
    inner = F.sum(F.when(F.col("inner"), F.col("copies")))
    totals = placed.groupBy("component").agg(inner.alias("together"), F.count_if(~F.col("inner")).alias("n_outer"),
                                             F.count("*").alias("n_all"))
    outer = totals.where("n_outer > 0")
    blocks = {c: F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n_outer", "n_all")}
    own = {c: F.pmod(F.xxhash64("node"), n).cast("int") for c, n in blocks.items()}
    rest = placed.join(outer, "component")
    left = rest.where("not inner").select("*", own["n_outer"].alias("i"), F.explode(F.sequence(F.lit(0), blocks["n_all"] - 1)).alias("j"))
    right = rest.select("*", F.explode(F.sequence(F.lit(0), blocks["n_outer"] - 1)).alias("i"), own["n_all"].alias("j"))

    def count(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "more": pa.array([], pa.int64())})
        (x, n, c), (y, m, d) = ((np.asarray(t.column("unit").combine_chunks().flatten()).reshape(t.num_rows, -1),
                                 t.column("node").to_numpy(), t.column("copies").to_numpy()) for t in (a, b))
        linked = (x @ y.T >= least) & (n[:, None] != m)
        core = b.column("inner").to_numpy()
        return pa.table({"node": np.concatenate([n, m[core]]), "more": np.concatenate([linked @ d, (c @ linked)[core]])})

    left, right = (side.toDF(*side.columns) for side in (left, right))
    keys = ["component", "i", "j"]
    more = (left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(count, "node long, more long")
            .groupBy("node").agg(F.sum("more").alias("more")))
    return placed.join(totals, "component").join(more, "node", "left").select(
        "node", "component", (F.when(F.col("inner"), F.col("together")).otherwise(F.col("copies")) - 1
                              + F.coalesce("more", F.lit(0))).alias("links"))


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Per row of (vec_id, embedding): vec_id, n_links, component_id and kept.

    Rows link if the cosine of their vectors is at least `least`.  A vector that is
    null, empty, zero or holds anything not finite links with nothing, and vectors of
    different lengths don't link.  component_id is the smallest vec_id that links
    reach, and its row is the one kept.  Rows that share a vec_id count as copies of
    each other if their vectors are equal; rows without vec_id are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
    sound = (F.coalesce(F.size("embedding") > 0, F.lit(False))
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    marked = rows.withColumn("key", F.when(sound, F.sha2(F.to_json("embedding"), 256)))
    nodes = saved(marked.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "vectors")
    found = [_groups(nodes.where(F.size("vector") == size), total, size, least)
             for size, total in nodes.groupBy(F.size("vector")).count().where("count > 1").collect()]
    reached = nodes.select("key", "node", F.col("node").alias("component"), (F.col("copies") - 1).alias("links"))
    if found:
        groups = reduce(DataFrame.unionByName, found).withColumnRenamed("id", "node")

        def unit(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1)
                    yield pa.RecordBatch.from_arrays([*(row.column(c) for c in ("node", "component", "copies")),
                                                      pa.array(list(unit_rows(row.column("vector"))))],
                                                     ["node", "component", "copies", "unit"])

        members = map_batches(nodes.join(groups, "node").select("node", "component", "copies", "vector"), unit,
                              "node long, component long, copies long, unit array<double>")
        counted = _count_links(members, least)
        reached = nodes.select("key", "node", "copies").join(counted, "node", "left").select(
            "key", "node", F.coalesce("component", "node").alias("component"),
            F.coalesce("links", F.col("copies") - 1).alias("links"))
    return marked.join(reached, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
