"""Groups of near-duplicate texts: an exact Jaccard self-join over word shingles.

Candidates come from PartEnum signatures.  Sets of similar size differ in at
most k shingles if they are similar enough.  The shingle domain is dealt into
parts, so that at least one part has at most one difference; each part is cut
again, and a signature covers all of its pieces but one.  Hence two similar sets
share a signature for sure.  Signatures only bring sets together: every link is
verified on the complete sets.  The most typical set of each signature is a hub.  Each
set is first compared with its closest hubs only, which joins nearly all near copies.
Sets around a hub are compared with each other only where they still lie in different
components.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.components import connected_components
from casewatch.llm.scratch import written
from casewatch.llm.textbytes import (LOWER_ASCII, NOT_WHITE_SPACE, U, Words, combine, mix, slices,
                                     text_bytes)

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Shingles that one task holds to compare sets; larger groups are compared block by block.
BLOCK_SHINGLES = 400_000


def shingle_sets(column: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text; shorter texts have one shingle of all words."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        words = Words(LOWER_ASCII[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a],
                      NOT_WHITE_SPACE)
        at, hashes = words.shingles(size)
        bounds = np.searchsorted(at, words.bounds)
        for k in range(b - a):
            first, last = words.bounds[k], words.bounds[k + 1]
            if 0 < last - first < size:
                yield combine([words.hashes[w:w + 1] for w in range(first, last)])
            else:
                yield np.unique(hashes[bounds[k]:bounds[k + 1]])


def set_key(shingles: np.ndarray) -> int:
    """Names a set by its content, so that texts with equal sets are one node."""
    return int(mix(np.array([mix(shingles).sum(dtype=U)], U) + U(len(shingles))).view(np.int64)[0])


@dataclass(frozen=True)
class Scheme:
    """How sets of one size band, and of the next larger one, are signed."""

    parts: int     # first-level parts
    pieces: int    # pieces of each part; 1 if similar sets are equal
    spare: int     # parts without differences beyond the one that is certain


@lru_cache(maxsize=None)
def size_bands(percent: int) -> tuple[list[int], list[Scheme]]:
    """Largest set size of each band, and its scheme.

    Sets that are ``percent`` similar lie in one band or in neighbouring ones.
    """
    tops, schemes, top = [], [], 0
    pieces = 2 if percent >= 85 else 4  # less similar sets have smaller parts: a signature covers more of them
    while top < 1 << 40:
        top = max(top + 1, (top + 1) * 100 // percent)
        differences = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        needed = differences // 2 + 1
        spare = needed // 12
        schemes.append(Scheme(needed + spare, 1 if not differences else 3 if differences < 16 else pieces, spare))
        tops.append(top)
    return tops, schemes


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set, in its own band and in the one below."""
    tops, _ = size_bands(percent)
    band = int(np.searchsorted(tops, len(shingles)))
    scrambled = mix(shingles)
    return np.concatenate([_signed(shingles, scrambled, percent, b) for b in (band, band - 1) if b >= 0])


@lru_cache(maxsize=256)
def _piece_names(percent: int, band: int) -> np.ndarray:
    scheme = size_bands(percent)[1][band]
    return mix(np.arange(scheme.parts * scheme.pieces, dtype=U) + U(band << 40))


def _signed(shingles: np.ndarray, scrambled: np.ndarray, percent: int, band: int) -> np.ndarray:
    scheme = size_bands(percent)[1][band]
    if scheme.pieces == 1:
        return mix(np.array([scrambled.sum(dtype=U) + U(band + 1)], U))
    shape = scheme.parts, scheme.pieces
    part = ((shingles >> U(32)) * U(scheme.parts)) >> U(32)
    piece = part * U(scheme.pieces) + (((shingles & U(0xFFFFFFFF)) * U(scheme.pieces)) >> U(32))
    piece = piece.view(np.int64)
    sums = np.zeros(scheme.parts * scheme.pieces, U)
    np.add.at(sums, piece, scrambled)
    sums, counts = sums.reshape(shape), np.bincount(piece, minlength=len(sums)).reshape(shape)
    covered = sums.sum(axis=1, keepdims=True, dtype=U) - sums
    names = mix(covered.ravel() + _piece_names(percent, band))
    # Empty signatures would bring unrelated sets together.  They are needed only
    # between two sets that both have more of them than there are spare parts.
    empty = counts.sum(axis=1, keepdims=True) == counts
    if empty.any() and empty.any(axis=1).sum() <= scheme.spare:
        return names[~empty.ravel()]
    return names


def _signature_blocks(size: int, percent: int, parts: int):
    """Pack each batch's signatures into one row per range of signatures.

    A row holds the upper 48 bits of each signature in ascending order, as three
    planes of 16 bits, and which of the row's nodes has it.  Nodes that share a
    signature within the batch are linked here, and only the most typical of them goes
    on with it, so a signature of very many nodes is sent once per batch.  The text that
    a group of near copies was made from is its most typical one: others share nearly all
    of its signatures.
    """

    def run(batches):
        for batch in batches:
            nodes, signed, seen = [], [], set()
            for shingles in shingle_sets(batch.column(0), size):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    nodes.append(key)
                    signed.append(signatures(shingles, percent))
            if not nodes:
                continue
            order = np.argsort(nodes)
            nodes, signed = np.array(nodes, np.int64)[order], [signed[k] for k in order]
            name, owner = np.concatenate(signed), np.repeat(np.arange(len(nodes)), list(map(len, signed)))
            order = np.argsort(name)
            name, owner = name[order] >> U(16), owner[order]
            first = np.concatenate(([True], name[1:] != name[:-1]))
            group = np.cumsum(first) - 1
            shared = np.flatnonzero(np.bincount(group)[group] > 1)
            typical = (255 * np.bincount(owner[shared], minlength=len(nodes)) // np.bincount(owner)).astype(np.uint8)
            owner[shared] = owner[shared][np.lexsort((owner[shared], 255 - typical[owner[shared]], group[shared]))]
            hub = owner[first][group]
            linked, times = np.unique(hub[~first] * len(nodes) + owner[~first], return_counts=True)
            name, owner = name[first], owner[first]
            edges = np.searchsorted(name, [(k << 48) // parts for k in range(parts + 1)])
            rows = []
            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                used, place = np.unique(owner[a:b], return_inverse=True)
                planes = name[a:b].view("<u2").reshape(-1, 4)[:, :3].T
                pairs, shares = linked[k::parts], times[k::parts]
                rows.append((k, planes.tobytes(), place.astype("<u4" if len(used) >> 16 else "<u2").tobytes(),
                             nodes[used].tobytes(), typical[used].tobytes(),
                             np.stack([nodes[pairs // len(nodes)], nodes[pairs % len(nodes)], shares]).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 5),
                                                strict=True)],
                names=["part", "names", "places", "nodes", "typical", "pairs"])

    return run


def _shared_signatures(batches):
    """Edges from the most typical node of each signature to its other nodes, for one range of signatures.

    ``near`` edges were found within one batch: their node's signature got here
    only with the batch's own hub.
    """
    names, nodes, ranks, pairs = [np.zeros(0, U)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)], []
    for batch in batches:
        for _, planes, places, own, typical, linked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = np.frombuffer(own, np.int64)
            name = np.zeros((len(planes) // 6, 4), "<u2")
            name[:, :3] = np.frombuffer(planes, "<u2").reshape(3, -1).T
            names.append(name.view(U).ravel())
            place = np.frombuffer(places, "<u4" if len(own) >> 16 else "<u2")
            nodes.append(own[place])
            ranks.append(255 - np.frombuffer(typical, np.uint8)[place])
            pairs.append(np.frombuffer(linked, np.int64).reshape(3, -1))
    name, node = np.concatenate(names), np.concatenate(nodes)
    order = np.lexsort((node, np.concatenate(ranks), name))
    name, node = name[order], node[order]
    first = np.concatenate(([True], name[1:] != name[:-1]))[:len(name)]
    hub = node[first][np.cumsum(first) - 1]
    far, times = np.unique(np.stack([hub, node])[:, hub != node], axis=1, return_counts=True)
    for (hub, node, shares), near in [((*far, times), False), *((linked, True) for linked in pairs)]:
        yield pa.RecordBatch.from_arrays(
            [pa.array(hub), pa.array(node), pa.array(np.full(len(hub), near)), pa.array(shares)],
            names=["hub", "node", "near", "shares"])


def signature_hubs(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``hub, node, near, shares``: nodes are joined to the hub of each signature they have.

    They reach it over ``near`` edges, found within a batch, and then over others.
    ``shares`` is the number of signatures that an edge stands for.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.select(text).mapInArrow(
        _signature_blocks(size, percent, parts),
        "part int, names binary, places binary, nodes binary, typical binary, pairs binary")
    return written(blocks.repartitionById(parts, F.col("part"))
                   .mapInArrow(_shared_signatures, "hub long, node long, near boolean, shares long")
                   .groupBy("hub", "node", "near").agg(F.sum("shares").alias("shares")), "signature-hubs")


def closest_hubs(edges: DataFrame) -> DataFrame:
    """``hub, node``: the hubs with which a node shares most signatures, at most three per node.

    These are one from its batch, one from others, and that of its hub in the batch.
    """
    best = edges.groupBy("node").agg(*(
        F.expr(f"max_by(hub, struct(shares, hub)) FILTER (WHERE {rows})").alias(name)
        for name, rows in (("near", "near"), ("far", "NOT near"))))
    behind = best.select(F.col("node").alias("near"), F.col("far").alias("behind"))
    return (best.join(behind, "near", "left").select(F.explode(F.array_distinct(F.array("near", "far", "behind")))
                                                     .alias("hub"), "node").filter("hub <> node"))


def open_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """``hub, node, component`` around the hubs whose sets lie in more than one component.

    ``groups`` has the ``component`` of each linked ``node``.  Components are looked up
    once per set, not once per edge, as a large group of near copies has many hubs.
    """
    ends = edges.select("hub", "node", "near").union(
        edges.select(F.lit(None).cast("long"), "hub", F.lit(None).cast("boolean")).distinct())
    sets = written(
        ends.groupBy("node").agg(F.collect_list(F.expr("CASE WHEN near THEN hub END")).alias("near"),
                                 F.collect_list(F.expr("CASE WHEN NOT near THEN hub END")).alias("far"))
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "sets-of-hubs")
    span = F.min("low").alias("low"), F.max("high").alias("high")
    behind = (sets.select(F.explode(F.concat("near", F.array("node"))).alias("node"), F.col("component").alias("low"),
                          F.col("component").alias("high")).groupBy("node").agg(*span))
    reached = sets.select("node", F.explode(F.concat("far", F.array("node"))).alias("hub"))
    mixed = (sets.join(behind, "node").select(F.explode(F.concat("far", F.array("node"))).alias("hub"), "low", "high")
             .groupBy("hub").agg(*span).filter("low <> high").select("hub"))
    around = written(reached.join(mixed, "hub"), "open-hubs")
    near = sets.select(F.explode("near").alias("node"), F.col("node").alias("next"))
    return (around.union(around.join(near, "node").select("hub", "next")).distinct()
            .join(sets.select("node", "component"), "node").select("hub", "node", "component"))


def _runs_of_sets(batches, size: int):
    """Node, component and shingles of the sets of each key, whose rows stand together."""
    key, held = None, []
    for batch in batches:
        *columns, texts = batch.columns
        rows = zip(*(c.to_pylist() for c in columns), shingle_sets(texts, size), strict=True)
        for *own, node, component, shingles in rows:
            if own != key:
                if held:
                    yield held
                key, held = own, []
            if len(shingles) and set_key(shingles) == node:  # an id may stand on several texts
                held.append((node, component, shingles))
    if held:
        yield held


def _verified_links(size: int, percent: int):
    """Rows sorted by ``hub, left, right``: compare the sets of each run that lie in different components."""

    def links(run):
        """Hold each set outside the largest component against all others at once."""
        sizes = np.array([len(shingles) for *_, shingles in run])
        ends = np.cumsum(sizes)
        component = np.unique([c for _, c, _ in run], return_inverse=True)[1]
        outside = np.flatnonzero(component != np.bincount(component).argmax())
        if not len(outside):
            return
        names, place = np.unique(np.concatenate([shingles for *_, shingles in run]), return_inverse=True)
        for x in outside.tolist():
            apart = component != component[x]
            if not apart.any():
                return
            own = np.zeros(len(names), np.uint8)
            own[place[ends[x] - sizes[x]:ends[x]]] = 1
            both = np.add.reduceat(own[place], ends - sizes, dtype=np.int64)
            for y in np.flatnonzero(apart & (100 * both >= percent * (sizes + sizes[x] - both))).tolist():
                if component[y] != component[x]:
                    yield run[x][0], run[y][0]
                    component[component == component[y]] = component[x]

    def run(batches):
        for held in _runs_of_sets(batches, size):
            yield _edges(list(links(held)))

    return run


def _links_to_hubs(size: int, percent: int):
    """Rows sorted by ``hub, block``, the hub first: compare each set with the hub only."""

    def run(batches):
        hub, shingles = None, None
        for batch in batches:
            found = []
            own, _, nodes, texts = batch.columns
            for wanted, node, other in zip(own.to_pylist(), nodes.to_pylist(), shingle_sets(texts, size), strict=True):
                if not len(other) or set_key(other) != node:  # an id may stand on several texts
                    continue
                if node == wanted:
                    hub, shingles = node, other
                elif hub == wanted:
                    both = len(np.intersect1d(shingles, other, assume_unique=True))
                    if 100 * both >= percent * (len(shingles) + len(other) - both):
                        found.append((hub, node))
            yield _edges(found)

    return run


def _edges(found) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _dealt(around: DataFrame) -> DataFrame:
    """Deal the sets around each hub to ``blocks`` of bounded size."""
    blocks = around.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    return around.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))


def similar_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Words are runs without ASCII white space, A-Z in lower case.  Two texts link
    if ``100 * |intersection| >= percent * |union|`` of their distinct shingles;
    the component is the least id that can be reached over links.  Texts without
    words, null included, have no shingles and stay alone.  Sets are named by
    64-bit hashes.
    """

    @F.arrow_udf("n long, node long")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(texts, size)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in sets], pa.int64()),
                                           pa.array([k for _, k in sets], pa.int64())], names=["n", "node"])

    members = written(docs.select(F.col(doc_id).alias("doc_id"), describe(text).alias("set"))
                      .select("doc_id", F.col("set.n").alias("n_shingles"), F.col("set.node").alias("node")),
                      "shingle-sets")
    # One text stands for each set.  Candidates grow with the corpus, so they are not for broadcasting.
    chosen = (members.filter("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node")
              .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("own_text"))
    edges = signature_hubs(docs, text, size, percent)

    # Most near copies are similar to one of their closest hubs.
    dealt = _dealt(written(closest_hubs(edges).join(chosen, "node"), "closest-hubs"))
    dealt = dealt.select("hub", "block", "node", "doc_id").union(
        dealt.select("hub", "block").distinct().join(chosen.withColumnRenamed("node", "hub"), "hub")
        .select("hub", "block", "hub", "doc_id"))
    to_hubs = (dealt.hint("merge").join(texts, "doc_id").select("hub", "block", "node", "own_text")
               .repartition("hub", "block").sortWithinPartitions("hub", "block", F.col("hub") != F.col("node"))
               .mapInArrow(_links_to_hubs(size, percent), "a long, b long"))
    groups = connected_components(written(to_hubs, "links-to-hubs"))

    # What is similar beyond that lies around hubs whose sets are still apart.
    dealt = _dealt(written(open_groups(edges, groups).join(chosen, "node"), "candidates"))
    sets = (dealt.hint("merge").join(texts, "doc_id")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("hub", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                    "node", "component", "own_text"))
    links = (sets.repartition("hub", "left", "right").sortWithinPartitions("hub", "left", "right")
             .mapInArrow(_verified_links(size, percent), "a long, b long"))
    groups = connected_components(written(links.union(groups), "near-copy-links"))

    linked = members.join(groups, "node")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(least, "component").select("node", "component_id")
    alone = members.groupBy("node").agg(F.min("doc_id").alias("least"))
    return (members.join(found, "node", "left").join(alone, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id"))
                    .otherwise(F.coalesce("component_id", "least")).alias("component_id")))


def drop_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the row with the least id of each group stays.

    An id that stands on several rows is one document.  Rows without id stay.
    """
    gone = (similar_groups(docs, text, doc_id, size, percent)
            .filter("doc_id <> component_id").select(F.col("doc_id").alias("gone_id")))
    return docs.join(gone, docs[doc_id] == gone["gone_id"], "left_anti")
