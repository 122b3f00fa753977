"""Near-identical embeddings, found by searching a graph over overlapping clusters of vectors.

Every vector belongs to the clusters of its nearest centres, so close ones nearly always share a cluster. Each
cluster is searched in one task: a flat graph joins its vectors, and from the medoids each vector looks for all
others within the range (see ``near_graph``). A sample of vectors is then compared with all others; if too many of
their links are missing, the search is repeated with twice the overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.llm.groups import linked_groups
from nightledger.llm.near_graph import NearGraph, centres_of, nearest_centres
from nightledger.llm.tables import written
from nightledger.llm.vectors import usable_vectors, vector_length

COSINE = 0.95
OVERLAP = 3
# Vectors for which there is one cluster centre; at most MOST_CENTRES are sent to the tasks.
CENTRE_ROWS = 2048
MOST_CENTRES = 4096
# Vectors for each centre among those that the centres are found on.
FITTED = 16
# A graph holds no more vectors; a larger cluster has several, and its vectors search them all.
GRAPH_ROWS = 1 << 14
QUERIES = 1024
AUDITED = 1024
RECALL = 0.95

CELL = "cell int, guest boolean, key binary, copies long, vector binary, clusters array<int>"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def keyed_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, key and vector of every row. Equal vectors have equal keys; those that link with nothing have none."""
    length = vector_length(rows)
    single = isinstance(rows.schema["embedding"].dataType.elementType, T.FloatType)

    def key(batches):
        for batch in batches:
            at, values = usable_vectors(batch.column(1), length)
            used = values.any(axis=1)
            stored = (values[used] + 0.0).astype("<f4" if single else "<f8")
            vectors = np.full(batch.num_rows, None, object)
            vectors[at[used]] = [v.tobytes() for v in stored]
            keys = [None if v is None else hashlib.blake2b(v, digest_size=16).digest() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(keys, pa.binary()), pa.array(vectors, pa.binary())],
                                             names=["vec_id", "key", "vector"])

    return rows.select("vec_id", "embedding").mapInArrow(key, "vec_id long, key binary, vector binary")


class VectorReader:
    """Turns stored vectors back into unit vectors in double precision."""

    def __init__(self, rows: DataFrame):
        self.code = "<f4" if isinstance(rows.schema["embedding"].dataType.elementType, T.FloatType) else "<f8"

    def __call__(self, column) -> np.ndarray:
        stored = column.to_pylist() if hasattr(column, "to_pylist") else column
        return unit(np.frombuffer(b"".join(stored), self.code).reshape(len(stored), -1).astype(np.float64))


def shared_cluster(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number in both rows of clusters; pairs found in several clusters count in this one."""
    both = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return np.where(both, a, np.iinfo(np.int32).max).min(axis=1)


class Cell:
    """The vectors of one graph, and who was found to be linked through it."""

    def __init__(self, parts: list[pa.RecordBatch], read: VectorReader):
        table = pa.Table.from_batches(parts)
        self.keys = table["key"].to_pylist()
        self.copies = table["copies"].to_numpy()
        self.clusters = np.array(table["clusters"].to_pylist(), np.int32)
        self.graph = NearGraph(read(table["vector"]))
        self.labels = np.arange(len(self.keys))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give linked rows the same label, the smallest among them."""
        while (self.labels[a] != self.labels[b]).any():
            low = np.minimum(self.labels[a], self.labels[b])
            np.minimum.at(self.labels, self.labels[a], low)
            np.minimum.at(self.labels, self.labels[b], low)
            np.minimum.at(self.labels, a, low)
            np.minimum.at(self.labels, b, low)
            self.labels = self.labels[self.labels]

    def links(self, cluster: int, vectors: np.ndarray, clusters: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query: vectors linked through this cluster, copies counted, and a row it is linked with, or -1."""
        query, row = self.graph.search(vectors, own, COSINE)
        other = row != own[query]
        query, row = query[other], row[other]
        anchor = np.full(len(vectors), -1)
        anchor[query] = row
        self.join(anchor[query], row)
        inside = own[query] >= 0
        self.join(own[query[inside]], row[inside])
        counted = shared_cluster(clusters[query], self.clusters[row]) == cluster
        return np.bincount(query[counted], self.copies[row[counted]], minlength=len(vectors)).astype(np.int64), anchor


def search_cells(batches: Iterator[pa.RecordBatch], read: VectorReader, cluster_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Search every cell of a task, given its rows in order: the cell's own vectors first, then its guests."""

    def found(keys, links, others):
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(links, pa.int64()), pa.array(others, pa.binary())],
                                          names=["key", "links", "other"])

    def search(cell, number, vectors, clusters, keys, first):
        for begin in range(0, len(keys), QUERIES):
            part = slice(begin, begin + QUERIES)
            own = np.arange(begin, min(begin + QUERIES, len(keys))) if first else np.full(len(keys[part]), -1)
            links, anchor = cell.links(cluster_of[number], vectors[part], clusters[part], own)
            on = np.flatnonzero(anchor >= 0)
            yield found([keys[begin + i] for i in on], links[on], [cell.keys[anchor[i]] for i in on])

    def finish(cell):
        moved = np.flatnonzero(cell.labels != np.arange(len(cell.labels)))
        return found([cell.keys[i] for i in moved], np.zeros(len(moved), np.int64), [cell.keys[i] for i in cell.labels[moved]])

    own, cell, number = [], None, None

    def build():
        built = Cell(own, read)
        return built, search(built, number, built.graph.vectors, built.clusters, built.keys, True)

    for batch in batches:
        cells, guests = batch["cell"].to_numpy(), batch["guest"].to_numpy(zero_copy_only=False).astype(int)
        cuts = np.flatnonzero(np.diff(cells) | np.diff(guests)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if begin == end:
                continue
            part = batch.slice(begin, end - begin)
            if cells[begin] != number:
                if own:
                    cell, results = build()
                    yield from results
                if cell:
                    yield finish(cell)
                own, cell, number = [], None, cells[begin]
            if not guests[begin]:
                own.append(part)
                continue
            if own:
                cell, results = build()
                yield from results
                own = []
            if cell:
                yield from search(cell, number, read(part["vector"]), np.array(part["clusters"].to_pylist(), np.int32), part["key"].to_pylist(), False)
    if own:
        cell, results = build()
        yield from results
    if cell:
        yield finish(cell)


def _placed(vectors: DataFrame, read: VectorReader, centres: np.ndarray, overlap: int, graphs: np.ndarray) -> DataFrame:
    """Each vector in the cells of its nearest ``overlap`` clusters; ``graphs`` says how many cells a cluster has."""
    first = np.cumsum(graphs) - graphs

    def place(batches):
        for batch in batches:
            near = nearest_centres(read(batch["vector"]), centres, overlap)
            rows, _ = np.nonzero(near >= 0)
            cluster = near.ravel()
            many = graphs[cluster]
            home = np.frombuffer(b"".join(k[:4] for k in batch["key"].to_pylist()), "<u4")[rows] % many
            each = np.repeat(np.arange(len(rows)), many)
            block = np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many)
            taken = batch.take(pa.array(rows[each]))
            yield pa.RecordBatch.from_arrays(
                [pa.array((first[cluster[each]] + block).astype(np.int32)), pa.array(block != home[each]), taken["key"], taken["copies"],
                 taken["vector"], pa.array(list(near[rows[each]]), pa.list_(pa.int32()))],
                names=["cell", "guest", "key", "copies", "vector", "clusters"])

    return vectors.select("key", "copies", "vector").mapInArrow(place, CELL)


def _found_links(vectors: DataFrame, read: VectorReader, centres: np.ndarray, overlap: int) -> DataFrame:
    """Written table of key, links and other; a key's links add up over its rows."""
    single = np.ones(len(centres), np.int64)
    sizes = {r["cell"]: r["count"] for r in _placed(vectors, read, centres, overlap, single).groupBy("cell").count().collect()}
    graphs = np.array([max(1, -(-sizes.get(c, 0) // GRAPH_ROWS)) for c in range(len(centres))])
    cluster_of = np.repeat(np.arange(len(centres)), graphs)
    cells = _placed(vectors, read, centres, overlap, graphs).repartition(int(graphs.sum()), "cell").sortWithinPartitions("cell", "guest")
    return written(cells.mapInArrow(lambda batches: search_cells(batches, read, cluster_of), "key binary, links long, other binary"), "vector-links")


def audited_recall(vectors: DataFrame, found: DataFrame, read: VectorReader) -> float:
    """Share of links found, for ``AUDITED`` vectors that are compared with all others."""
    sample = vectors.orderBy("key").select("key", "vector").limit(AUDITED)
    queries = sample.collect()
    wanted = read([r["vector"] for r in queries])

    def compare(batches):
        total = np.zeros(len(queries))
        for batch in batches:
            total += (read(batch["vector"]) @ wanted.T >= COSINE).T @ batch["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([float(total.sum())])], names=["links"])

    own = vectors.orderBy("key").limit(AUDITED).agg(F.sum("copies")).first()[0]
    true = vectors.select("vector", "copies").mapInArrow(compare, "links double").agg(F.sum("links")).first()[0] - own
    seen = found.join(F.broadcast(sample.select("key")), "key", "left_semi").agg(F.sum("links")).first()[0] or 0
    return min(1.0, seen / true) if true > 0 else 1.0


def link_near_vectors(rows: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """Per row of ``rows`` (vec_id, embedding): vec_id, n_links, component_id, kept and recall.

    ``n_links`` counts the other rows whose vectors have a cosine of at least ``COSINE`` with this one, exact copies
    included. ``component_id`` is the smallest vec_id that links lead to; ``kept`` marks its row. ``recall`` is the
    share of links found in the audit, one value for all rows. Vectors that are null, zero or empty, hold a null or
    non-finite entry, or differ in length from most others link with nothing. An empty table gives an empty result.
    """
    read, keyed = VectorReader(rows), keyed_vectors(rows)
    vectors = written(keyed.where("key is not null").groupBy("key", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")), "distinct-vectors")
    count = vectors.count()
    alone = keyed.select("vec_id", "key")
    if not count:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"), F.lit(1.0).alias("recall"))
    clusters = min(MOST_CENTRES, -(-count // CENTRE_ROWS))
    fitted = read([r["vector"] for r in vectors.orderBy("key").select("vector").limit(FITTED * clusters).collect()])
    centres = centres_of(fitted, min(clusters, len(fitted)))
    while True:
        found = _found_links(vectors, read, centres, overlap)
        recall = audited_recall(vectors, found, read)
        if recall >= RECALL or overlap >= len(centres):
            break
        overlap *= 2
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = written(linked_groups(found.select(F.col("key").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "key"), "vector-groups")
    classes = vectors.select("key", "copies", "least_id").join(links, "key", "left").join(groups, "key", "left")
    named = written(classes.select("key", "least_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "root"), "vector-classes")
    smallest = named.where("root is not null").groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(smallest, "root", "left").select("key", "n_links", F.coalesce("component_id", "least_id").alias("component_id"))
    out = alone.join(named, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"), F.lit(recall).alias("recall"))
