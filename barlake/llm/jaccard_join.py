"""Exact joins of documents whose word-shingle sets have a high Jaccard similarity.

Jaccard distance is a metric. Documents are joined region by region: pivots split a region into
Voronoi cells, documents within twice the distance limit of a cell's border enter both cells, and
cells are joined in turn until they are small. By the triangle inequality no link is lost.

Pivots cannot tell unrelated documents apart, as those are all at distance 1 from each other. The
first split therefore uses what every link must share: sets that differ in at most ``d`` shingles,
dealt by hash into more than ``d`` parts, agree on a whole part. With ``k`` more parts they agree on
``k`` more, so each document can leave out the ``k`` parts that most others hold: these come from
widespread passages and would tie unrelated documents together. Documents that share a part left in,
directly or through others, form the regions; a document with no such partner has no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.staging import staged
from barlake.llm.words import mix, ngram_hashes, word_batches

_DOCUMENT, _PART, _LINK = 0, 1, 2


def shingle_sets(words: np.ndarray, starts: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct ``n``-word shingles of each text; with fewer words, the whole text as one."""
    hashes, at = ngram_hashes(words, starts, n)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    for i in np.flatnonzero((np.diff(starts) < n) & (np.diff(starts) > 0)):
        short = words[starts[i] : starts[i + 1]]
        sets[i] = ngram_hashes(short, np.array([0, len(short)]), len(short))[0]
    return sets


def size_rings(largest: int) -> np.ndarray:
    """Lower bounds of set-size classes, each about a quarter wide."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return np.array(bounds, np.int64)


def shared_parts(items: np.ndarray, percent: int, rings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one sorted set, and with each key how many of its class the set can spare.

    Any two sets with the given similarity share more keys of one class than either can spare. A set
    is keyed for its own size class and, where it may link with a smaller set of the class below, for
    that one too. The second result is twice the number to spare, plus one for the class below."""
    keys, spares = [], []
    own = int(np.searchsorted(rings, len(items), "right")) - 1
    for ring in (own, own - 1):
        if ring < 0 or (ring < own and 100 * (rings[own] - 1) < percent * len(items)):
            break
        differ = int((rings[ring + 1] - 1) * (100 - percent) // percent)
        spare = -(-differ // 4)
        parts = differ + 1 + spare
        part = (items >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums = np.add.reduceat(mix(items), begins)
        keys.append(mix(sums * np.uint64(3) + part[begins] + np.uint64(ring << 32)))
        if parts - len(begins) > spare:
            # All parts that agree might be empty ones. Then the smallest shingles must overlap.
            keys.append(mix(items[: differ + 1] + np.uint64((ring << 1) + 1)))
        left = max(spare - (parts - len(begins)), 0)
        spares.append(np.full(sum(map(len, keys)) - sum(map(len, spares)), 2 * left + (ring < own)))
    return np.concatenate(keys), np.concatenate(spares)


class Region:
    """Joins the sets of one region; ``root`` groups those linked so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.limit = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.ends = np.cumsum(self.sizes)
        values, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.items = self.items.astype(np.int32)
        self.mark = np.zeros(len(values), bool)
        self.root = np.arange(len(sets))
        # Two linked sets share one of their rarest items, so many: the other items add no partner.
        often = np.bincount(self.items)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        order = np.lexsort((self.items, often[self.items], owner))
        place = np.arange(len(order)) - np.repeat(self.ends - self.sizes, self.sizes)
        rare = order[place < np.repeat(self.sizes - -(-self.sizes * percent // 100) + 1, self.sizes)]
        self.rare_ends = np.cumsum(np.bincount(owner[rare], minlength=len(sets)))
        self.rare = self.items[rare]
        by_item = np.argsort(self.rare, kind="stable")
        self.holders = owner[rare][by_item]
        self.holder_ends = np.cumsum(np.bincount(self.rare, minlength=len(values)))

    def _partners(self, one: int) -> np.ndarray:
        """Sets that share a rare item with one set, itself included."""
        items = self.rare[self.rare_ends[one - 1] if one else 0 : self.rare_ends[one]]
        ends = self.holder_ends[items]
        begins = np.where(items > 0, self.holder_ends[items - 1], 0)
        sizes = ends - begins
        return np.unique(self.holders[np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())])

    def _compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances from one set to others; links those within the limit."""
        own = self.items[self.ends[one] - self.sizes[one] : self.ends[one]]
        self.mark[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.repeat(self.ends[others] - ends, sizes) + np.arange(ends[-1])
        both = np.add.reduceat(self.mark[self.items[at]], ends - sizes, dtype=np.int64)
        self.mark[own] = False
        either = sizes + self.sizes[one] - both
        roots = np.unique(self.root[others[100 * both >= self.percent * either]])
        if len(roots):
            self.root[np.isin(self.root, roots) | (self.root == self.root[one])] = min(roots[0], self.root[one])
        return 1 - both / either

    def join(self, members: np.ndarray, leaf: int = 48, pivots: int = 6) -> None:
        """Find enough links among ``members`` to connect all that are linked."""
        waiting = [members]
        while waiting:
            members = waiting.pop()
            if len(np.unique(self.root[members])) < 2:
                continue
            far = np.zeros((0, len(members)))
            if len(members) > leaf:
                chosen = members[np.linspace(0, len(members) - 1, pivots).astype(int)]
                far = np.stack([self._compare(p, members) for p in chosen])
                near = far <= far.min(0) + 2 * self.limit
                if near.sum(1).max() <= 0.7 * len(members):
                    waiting += [members[cell] for cell in near if cell.sum() > 1]
                    continue
            # Too small or too dense to split: compare what the pivots leave open.
            place = np.full(len(self.root), -1)
            place[members] = np.arange(len(members))
            for i, one in enumerate(members):
                at = place[self._partners(one)]
                at = at[at > i]
                a, b = self.sizes[one], self.sizes[members[at]]
                open_ = self.root[members[at]] != self.root[one]
                open_ &= 100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)
                open_ &= (np.abs(far[:, at] - far[:, i : i + 1]) <= self.limit).all(0)
                if open_.any():
                    self._compare(one, members[at[open_]])


def jaccard_groups(
    docs: DataFrame,
    shingle: int = 3,
    percent: int = 90,
    region_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of non-space bytes with A-Z as a-z. Two documents link when their sets share at
    least ``percent`` percent of their union; a component is everything reachable over links, named
    after its smallest id. A text without words (or null) links with nothing. Rows that share an id
    count as one document linked with the partners of each; rows with a null id link with nothing
    and have a null component. An empty table gives an empty result. Links are exact but for
    collisions of 64-bit hashes."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    schema = "kind int, a long, b long, n long"

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, starts in word_batches(batches):
            sets = shingle_sets(words, starts, shingle)
            sizes = np.array([len(s) for s in sets], np.int64)
            rings = size_rings(int(sizes.max(initial=1)))
            whole = np.array([mix(np.add.reduce(mix(s), keepdims=True))[0] if len(s) else 0 for s in sets], np.uint64)
            ids = batch.column(1)
            yield _rows(_DOCUMENT, ids, whole, sizes)
            named = np.flatnonzero((sizes > 0) & ids.is_valid().to_numpy(zero_copy_only=False))
            if not len(named):
                continue
            # Of equal sets in the batch, the smallest id holds the parts and the others link to it.
            values = ids.fill_null(0).to_numpy()
            named = named[np.lexsort((values[named], whole[named]))]
            first = np.append(True, whole[named[1:]] != whole[named[:-1]])
            lowest = named[first][np.cumsum(first) - 1]
            yield _rows(_LINK, values[named[~first]], values[lowest[~first]])
            named = named[first]
            keys, spares = zip(*[shared_parts(sets[i], percent, rings) for i in named])
            owner = np.repeat(values[named], [len(k) for k in keys])
            yield _rows(_PART, owner, np.concatenate(keys), np.concatenate(spares))

    found = staged(rows.mapInArrow(sketch, schema), "jaccard-parts")
    documents = found.where(F.col("kind") == _DOCUMENT).select(
        F.col("a").alias("doc_id"), F.col("b").alias("whole"), F.col("n").alias("n_shingles")
    )
    parts = found.where(F.col("kind") == _PART).select("a", F.col("b").alias("key"), "n")
    holders = parts.groupBy("key").agg(F.count("*").alias("holders"), F.min("a").alias("low"), F.max("a").alias("high"))
    # One order of all parts, so that two linked sets never leave out all they share.
    rank = F.row_number().over(Window.partitionBy("a", F.col("n") % 2).orderBy(F.desc("holders"), "key"))
    shared = parts.join(holders.where("low < high"), "key").select("a", "key", "n", rank.alias("rank"))
    shared = staged(shared.where("rank > n div 2").select("a", "key"), "jaccard-shared")
    lowest = shared.groupBy("key").agg(F.min("a").alias("low"))
    loose = found.where(F.col("kind") == _LINK).select("a", "b").unionByName(
        shared.join(lowest, "key").where("a != low").select("a", F.col("low").alias("b")).distinct()
    )
    # Equal sets need no comparison: the smallest id stands for them.
    same = documents.where("n_shingles > 0 and doc_id is not null").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    regions = connected_components(loose).join(same, F.col("id") == F.col("first_id")).select("id", "component", "n_shingles")
    sums = regions.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total")).where("members > 1")
    tasks = staged(
        regions.join(sums, "component").select("id", "component", F.ceil(F.col("total") * 8 / region_bytes).alias("blocks")),
        "jaccard-regions",
    )
    links = _verified_links(rows, tasks, shingle, percent)
    joined = connected_components(links)
    return (
        documents.join(same, ["whole", "n_shingles"], "left")
        .join(joined, F.col("first_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def _rows(kind: int, a: np.ndarray | pa.Array, b: np.ndarray, n: np.ndarray | None = None) -> pa.RecordBatch:
    a = a if isinstance(a, pa.Array) else pa.array(a.astype(np.int64))
    columns = [pa.array(np.full(len(a), kind, np.int32)), a, pa.array(np.ascontiguousarray(b).view(np.int64))]
    columns.append(pa.array(n if n is not None else np.zeros(len(a), np.int64)))
    return pa.RecordBatch.from_arrays(columns, ["kind", "a", "b", "n"])


def _verified_links(rows: DataFrame, tasks: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every linked pair of the regions in ``tasks``.

    A region too large for one task is cut into blocks, and every two blocks meet in one task."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, starts in word_batches(batches):
            found = [s.tobytes() for s in shingle_sets(words, starts, shingle)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())], ["id", "component", "blocks", "items"])

    members = (
        rows.join(tasks, rows["doc_id"] == tasks["id"])
        .select("text", "id", "component", "blocks")
        .mapInArrow(sets, "id long, component long, blocks long, items binary")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = members.withColumn("other", other).select(
        "id", "component", "items", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def join(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        region = Region([np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()], percent)
        region.join(np.argsort(ids))
        linked = region.root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[region.root[linked]]})

    return tiles.groupBy("component", "i", "j").applyInArrow(join, "a long, b long")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near copies, columns unchanged.

    The smallest id stays. Rows without an id or without words all stay."""
    groups = jaccard_groups(docs, id_col=id_col, text_col=text_col, **options)
    drop = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(drop, docs[id_col] == drop["_id"], "left_anti")
