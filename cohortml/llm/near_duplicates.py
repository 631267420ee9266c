"""Groups of near-duplicate documents: SuperMinHash signatures, banding, verification, union-find.

A document is its set of distinct word shingles. SuperMinHash gives each shingle a random
permutation of the signature's slots and writes the shingle's rank there, so a signature's
slots depend on each other in a way that lowers their variance, and once every slot has a
rank no later one can be lower: long documents need only a few steps per shingle.
Documents that agree in all slots of a band become candidates, and candidates are compared
by their full sets. At a similarity of 0.8 a pair is missed about twice in a million.

Large groups never become all pairs. Exact copies of a set are one node. In every bucket
the nodes are compared with its smallest node first; only nodes that are still in different
groups afterwards are compared with each other, and of these only pairs that meet in one
of their rarest shingles, without which they could not reach the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import SMALL_BLOCK_BYTES, blocks, lists, mix, words
from cohortml.llm.components import components, stored
from cohortml.session import job_folder

BANDS, ROWS = 72, 8
SLOTS = BANDS * ROWS
EMPTY = np.uint32(0xFFFFFFFF)
#: Shingles whose permutations are held in memory at a time.
GROUP = 1 << 13


def shingle_sets(values: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each value's shingles of ``size`` words; fewer words make one shingle."""
    hashes, offsets = words(values)
    runs = hashes.copy()
    for k in range(1, size):
        runs[: len(hashes) - k] = mix(runs[: len(hashes) - k]) + hashes[k:]
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            whole = hashes[a : min(a + 1, b)].copy()
            for h in hashes[a + 1 : b]:
                whole = mix(whole) + h
            sets.append(whole)
    return sets


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures: per slot the least (step, random) rank, in the high and low bits of 32."""
    out = np.full((len(sets), slots), EMPTY, np.uint32)
    sizes = np.array([len(s) for s in sets])
    begin = 0
    while begin < len(sets):
        end = max(begin + 1, int(np.searchsorted(np.cumsum(sizes[begin:]), GROUP, "right")) + begin)
        for part in range(0, max(1, int(sizes[begin:end].sum())), GROUP):
            shingles = np.concatenate(sets[begin:end])[part : part + GROUP]
            owner = np.repeat(np.arange(begin, end), sizes[begin:end])[part : part + GROUP]
            _rank(shingles, owner, out)
        begin = end
    return out


def _rank(shingles: np.ndarray, owner: np.ndarray, out: np.ndarray) -> None:
    """Enter the ranks of these shingles in the signatures of their owners."""
    slots = out.shape[1]
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(shingles), 1))
    row = np.arange(len(shingles))
    flat = out.reshape(-1)
    for step in range(slots):
        # A signature is final once its highest rank is below this step's.
        open_rows = np.zeros(len(out), bool)
        here = np.unique(owner)
        open_rows[here] = out[here].max(1) >= np.uint32(step << 22)
        keep = open_rows[owner]
        if not keep.all():
            shingles, owner, row = shingles[keep], owner[keep], row[keep]
        if not len(shingles):
            return
        draw = mix(shingles + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        other = step + ((draw >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        slot = order[row, other]
        order[row, other] = order[row, step]
        rank = np.uint32(step << 22) | (draw & np.uint64(0x3FFFFF)).astype(np.uint32)
        np.minimum.at(flat, owner * slots + slot, rank)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    rows = found.reshape(len(found), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys) + rows[:, :, k]
    return mix(keys)


def sketch(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, number of distinct shingles, a digest of their set, and the keys of its bands."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col, SMALL_BLOCK_BYTES):
            sets = shingle_sets(batch[text_col], size)
            full = np.array([len(s) > 0 for s in sets])
            keys = band_keys(signatures(sets))[full].view(np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: batch[id_col],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array(digests, pa.binary()),
                    "bands": lists(keys.reshape(-1), np.concatenate([[0], np.cumsum(full * BANDS)])),
                }
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_shingles long, set_id binary, bands array<long>")


def _full_sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col, SMALL_BLOCK_BYTES):
            sets = shingle_sets(batch[text_col], size)
            values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_pydict({"node": batch[id_col], "shingles": lists(values, np.cumsum([0, *map(len, sets)]))})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"node {kind}, shingles array<long>")


#: A key with more than this part of all rows is dealt over ``PARTS`` tasks; there are at most 1 / HOT such keys.
HOT, PARTS = 0.001, 32


def spread_join(many: DataFrame, one: DataFrame, key: str, by: str, counts: DataFrame) -> DataFrame:
    """``many`` joined to ``one``, which has few rows per key, without sending a frequent key to one task.

    ``counts`` (``key, rows``) tells how often keys occur in ``many``. Rows of a frequent key are dealt by the column
    ``by``, and each share meets its own copy of the key's row.
    """
    total = counts.agg(F.sum("rows")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("rows") > max(total * HOT, 1000)).select(key, F.lit(True).alias("hot")))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = many.join(hot, key, "left").withColumn("part", part).drop("hot")
    copied = one.join(hot, key, "left").withColumn("part", F.explode(parts)).drop("hot")
    return dealt.join(copied, [key, "part"]).drop("part")


def _rare_shingles(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``node, own, rare``: how many shingles only this set has, and its next rarest ones, rarest first.

    If two sets must share k shingles, a set of n can lack n - k of them, so of the first n - k + 1
    of both sets, in one order for all, at least one is shared. ``rare`` is long enough for every set that
    could be linked; a set with too many shingles of its own has no row.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = stored(each.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1"), folder, "common")
    ranked = spread_join(each, common, "shingle", "node", common).groupBy("node").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("rows", "shingle"))).alias("common"))
    own = F.col("n") - F.size("common")
    spare = F.floor(F.col("n") * (100 - percent) / 100) + 1 - own
    # Half of each hash is enough: chance agreements only add comparisons.
    return ranked.where(spare > 0).select("node", own.alias("own"), F.transform(F.slice("common", F.lit(1), spare.cast("int")), lambda x: F.shiftright(x["shingle"], 32).cast("int")).alias("rare"))


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` % or more of their union in common.

    Returns one row per input row: id, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to, its own included) and ``kept`` (whether it is that document). Links are
    confirmed on the full sets. The banding is made for similarities from 0.8 up.

    Texts without words, null ones included, are linked with nothing. Rows without an id are
    not compared; they are their own group (null) and kept. Rows that share an id count as one document.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near-duplicates")
    sketches = stored(sketch(docs, size, id_col, text_col), folder, "sketches")
    usable = sketches.where(F.col("set_id").isNotNull() & F.col(id_col).isNotNull())
    classes = stored(
        usable.groupBy("set_id").agg(F.min(id_col).alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        folder,
        "classes",
    )
    buckets = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    shared = stored(shared, folder, "shared")
    members = stored(spread_join(buckets, shared, "bucket", "node", shared.select("bucket", "rows")).select("bucket", "node", "n", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")), folder, "members")
    sets = stored(
        _full_sets(docs.join(members.select(F.col("node").alias(id_col)).distinct(), id_col, "left_semi"), size, id_col, text_col),
        folder,
        "sets",
    )

    def alike(a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (a, b) that are links by their full sets. Many pairs can have the same ``b``."""
        pairs = stored(pairs.select("a", "b"), folder, f"{name}-pairs")
        one, two = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"set_{k}")) for k in ("a", "b"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        counts = pairs.groupBy("b").agg(F.count("*").alias("rows"))
        links = spread_join(pairs.join(one, "a"), two, "b", "a", counts).where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent)
        return stored(links.select("a", "b"), folder, name)

    hubs = members.where((F.col("node") != F.col("hub")) & alike("n", "hub_n")).select(F.col("node").alias("a"), F.col("hub").alias("b")).groupBy("a", "b").count()
    # The more buckets two nodes share, the more alike they are; a node has one hub per band at most.
    closest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("order"), "b"))), 1, 3)
    nearest = hubs.groupBy("a").agg(closest.alias("b")).select("a", F.explode("b.b").alias("b"))
    links = confirmed(nearest, "links-nearest")
    roots = stored(components(links, f"{folder}/nearest"), folder, "roots-nearest")

    def apart(pairs: DataFrame) -> DataFrame:
        """Those of the pairs that are in different groups so far."""
        for k in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(k), F.col("root").alias(f"root_{k}")), k, "left")
        return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")

    links = links.union(confirmed(apart(hubs), "links-hubs"))
    roots = stored(components(links, f"{folder}/hubs"), folder, "roots-hubs")

    grouped = members.join(roots, "node", "left").select("bucket", "node", "n", F.coalesce("root", "node").alias("root"))
    # Two nodes of a bucket's largest group need no comparison, so one of each pair is outside it.
    largest = (
        grouped.groupBy("bucket", "root").agg(F.count("*").alias("rows"))
        .groupBy("bucket").agg(F.max_by("root", F.struct("rows", "root")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("bucket", "main")
    )
    mixed = stored(grouped.join(largest, "bucket"), folder, "mixed")
    mixed = stored(mixed.join(_rare_shingles(sets.join(mixed.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), percent, folder), "node"), folder, "rare")
    each = mixed.select("bucket", "main", "node", "n", "root", "own", F.posexplode("rare").alias("at", "shingle"))
    a, b = (each.select("bucket", "shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("node", "n", "root", "own", "at")], *["main"] * (k == "a")) for k in ("a", "b"))
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    early_a, early_b = (F.col(f"at_{k}") < F.col(f"n_{k}") - needed + 1 - F.col(f"own_{k}") for k in ("a", "b"))
    once = (F.col("root_b") == F.col("main")) | (F.col("node_a") > F.col("node_b"))
    rest = (
        a.where("root_a != main").join(b, ["bucket", "shingle"])
        .where((F.col("root_a") != F.col("root_b")) & once & alike("n_a", "n_b") & early_a & early_b)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )
    late = confirmed(rest, "links-rest")
    if not late.isEmpty():
        roots = stored(components(links.union(late), f"{folder}/rest"), folder, "roots-rest")

    nodes = classes.join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("component_id"))
    # Equal sets share their node; rows that share an id share the smallest group of their texts.
    return (
        sketches.drop("bands")
        .join(nodes, "set_id", "left")
        .withColumn("component_id", F.when(F.col(id_col).isNotNull(), F.coalesce("component_id", id_col)))
        .select(id_col, "n_shingles", "component_id", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)).alias("kept"))
    )
