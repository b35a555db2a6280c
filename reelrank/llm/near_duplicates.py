"""Groups of near-duplicate documents: a Jaccard join of five-word shingle sets.

Two documents link when their sets' intersection is at least 80 % of their union.
The join is size-aware.  Shingles are ordered with the frequent ones last, so linked
sets share the front of this order.  Small sets send every pair of shingles of their
front and meet only where a whole pair agrees; large sets send single shingles, whose
inverted lists are scanned, and drop out unless enough of these occur elsewhere.  The boundary is where the two cost the same over the
corpus's set sizes.

Equal sets count as one.  A list's sets are compared with a few of them at a time, and
only across groups not yet connected, until the list is one group or all its links are
known; so a large group of copies costs a few comparisons for each member.  A list knows
how many shingles each set has before the list's own.  In the list of two sets' first
common shingle none of these are common, so sets with too many of them are not compared.

Words are compared with A-Z folded.  A text of fewer than five words is one shingle.
Null texts and texts without words have no shingles and link with nothing.  Repeated
rows link with each other; rows without a doc_id are left out.  Set and shingle hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.exchange import SCHEMA, Sender, from_planes, planes, received, shard_count
from reelrank.llm.words import find_words, mix, read_documents, shingle_sets, slices
from reelrank.session import checkpoint_root

SHINGLE = 5
PERCENT = 80
FREQUENT = 200_000  # shingles whose order of frequency is known to all tasks
SCAN = 3.0  # cost of scanning one posting, in sent subsets
SPARE = 5  # a large set sends a fifth of its shingles more than needed, and must then meet as many
BITS = 26
ROOM = 500_000  # shingles of either side that one call compares


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sets(part: pa.RecordBatch) -> list[np.ndarray]:
    return shingle_sets(find_words(part.column("text")), SHINGLE)


def measure(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's set (doc_id, set_id, n_shingles), and the shingles common within some stretch of the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = _sets(part)
            ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
            shingles, texts = np.unique(np.concatenate(sets), return_counts=True)
            common = texts > 3
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([part.column("doc_id").cast(pa.int64()), pa.nulls(common.sum(), pa.int64())]),
                    pa.concat_arrays([ids, pa.array(shingles[common].view(np.int64))]),
                    pa.array(np.concatenate([np.array([len(s) for s in sets], np.int64), texts[common]])),
                    pa.array(np.arange(len(sets) + common.sum()) >= len(sets)),
                ],
                ["doc_id", "id", "n", "is_shingle"],
            )

    rows = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, id long, n long, is_shingle boolean").checkpoint()
    members = rows.where("not is_shingle").select("doc_id", F.col("id").alias("set_id"), F.col("n").alias("n_shingles"))
    return members, rows.where("is_shingle").groupBy("id").agg(F.sum("n").alias("n"))


def choose_boundary(members: DataFrame) -> int:
    """The largest size of sets that send pairs of shingles, by total cost over the corpus."""
    most = 200
    sizes = np.zeros(most + 1)
    for n, sets in members.groupBy(F.least("n_shingles", F.lit(most)).alias("n")).count().collect():
        sizes[n] = sets
    front = np.arange(most + 1) - _least_common(np.arange(most + 1))
    pairs = np.cumsum(sizes * (front + 2) * (front + 1) / 2)
    single = np.cumsum((sizes * (front + np.maximum(1, np.arange(most + 1) // SPARE)) * (1 + SCAN))[::-1])[::-1]
    cost = [pairs[x] + single[min(most, x * PERCENT // 100 + 1)] for x in range(4, most)]
    return 4 + int(np.argmin(cost))


def _least_common(n):
    """The fewest shingles that a set of ``n`` shares with any set it links with."""
    return -(-n * PERCENT // 100)


@lru_cache(maxsize=256)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def signatures(shingles: np.ndarray, frequent: np.ndarray, rank: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set sends, and the number of other shingles before each; -1 for what lies behind the set's front.

    Two linked sets of different content have one of their fronts' signatures in common.
    """
    n = len(shingles)
    if n < 4:  # links with equal sets only
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        shingles = shingles[np.argsort(np.where(frequent[at] == shingles, rank[at], -1), kind="stable")]
    front, out, before = n - int(_least_common(n)), [], []
    if n <= boundary:
        i, j = _pairs(front + 2)
        low, high = np.minimum(shingles[i], shingles[j]), np.maximum(shingles[i], shingles[j])
        out.append(mix(low * np.uint64(0x9E3779B97F4A7C15) + high))
        before.append(j - 1)
    if n * 100 > boundary * PERCENT:
        out.append(shingles[: front + max(1, n // SPARE)])
        places = np.arange(len(out[-1]))
        before.append(np.where(places <= front, places, -1))
    return np.concatenate(out), np.concatenate(before)


def inverted_lists(docs: DataFrame, common: DataFrame, boundary: int, shards: int) -> DataFrame:
    """Sets that share signatures: rows (list_id, set_id, n, before, shared), equal lists once.

    Linked sets share at least ``n // SPARE`` single shingles, ``n`` being the smaller
    set's size, so a large set with fewer shared ones has no link.  Only fronts make
    lists, which keeps out sets that have no more than frequent passages in common.
    ``before`` is the fewest shingles that the set has before one of the list's signatures.
    ``shared`` grows with the part of a set that others have too.
    """
    top = common.orderBy(F.desc("n"), "id").limit(FREQUENT).toArrow()
    ids = top["id"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    rank = np.argsort(np.argsort(top["n"].to_numpy(), kind="stable"))
    shared = docs.sparkSession.sparkContext.broadcast((ids[order], rank[order]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, seen = Sender(shards), set()
        for part in slices(batches):
            keys, owners, sizes = [], [], []
            for s in _sets(part):
                if len(s) >= 4 and (own := set_id(s)) not in seen:
                    seen.add(own)
                    found, before = signatures(s, *shared.value, boundary)
                    keys.append(found)
                    owners.append(np.full(len(found), own))
                    sizes.append(len(s) << 32 | before + 1)
            if len(seen) > 1 << 20:
                seen.clear()
            if keys:
                yield from sender.add(np.concatenate(keys), np.concatenate(owners), np.concatenate(sizes))
        yield from sender.flush()

    def several(keys: np.ndarray) -> np.ndarray:
        """Which of the sorted keys occur more than once."""
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] == keys[:-1]
        return same[1:] | same[:-1]

    def meet(table: pa.Table) -> pa.Table:
        keys, owners, sizes = received(table)
        order = np.lexsort((owners, keys))
        keys, owners, sizes = keys[order], owners[order], sizes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
        keys, owners, sizes = keys[new], owners[new], sizes[new]
        kept = several(keys)
        keys, owners, sizes = keys[kept], owners[kept], sizes[kept]
        sets, first, met = np.unique(owners, return_index=True, return_counts=True)
        counts = {"list_id": pa.nulls(len(sets), pa.int64()), "set_id": sets, "n": sizes[first] >> 32, "before": np.zeros(len(sets), np.int64), "met": met}
        leads = sizes & 0xFFFFFFFF > 0
        keys, owners, sizes = keys[leads], owners[leads], sizes[leads]
        kept = several(keys)
        keys, owners, sizes = keys[kept], owners[kept], sizes[kept]
        if not len(keys):
            return pa.table(counts)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        names = mix(np.add.reduceat(mix(owners.view(np.uint64)), starts))
        names = np.repeat(names, np.diff(np.append(starts, len(keys)))).view(np.int64)
        order = np.lexsort((sizes, owners, names))
        names, owners, sizes = names[order], owners[order], sizes[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (owners[1:] != owners[:-1])
        names, owners, sizes = names[new], owners[new], sizes[new]
        lists = {"list_id": names, "set_id": owners, "n": sizes >> 32, "before": (sizes & 0xFFFFFFFF) - 1, "met": np.zeros(len(names), np.int64)}
        return pa.concat_tables([pa.table(counts), pa.table(lists)])

    sent = docs.select("text").mapInArrow(send, SCHEMA)
    rows = sent.groupBy("shard").applyInArrow(meet, "list_id long, set_id long, n long, before long, met long").checkpoint()
    least = F.expr(f"greatest(1, ceil(n * {PERCENT} / 100) div {SPARE})")
    met = rows.where("list_id is null").groupBy("set_id", "n").agg(F.sum("met").alias("met")).where((F.col("n") <= boundary) | (F.col("met") >= least))
    lists = rows.where("list_id is not null").groupBy("list_id", "set_id", "n").agg(F.min("before").alias("before"))
    return lists.join(met.select("set_id", (F.col("met") / F.col("n")).alias("shared")), "set_id")


def stored_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the sets of the documents whose doc_id is ``wanted``, laid out by set_id.

    A table of 2**BITS bits tells every task which documents it can leave out.  The few
    that it lets through wrongly repeat a set or find no partner.
    """
    folded = F.col("doc_id").bitwiseXOR(F.shiftright("doc_id", 17)).bitwiseAND(F.lit((1 << BITS) - 1))
    words = wanted.select(folded.alias("at")).select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bit"))
    marks = np.zeros(1 << (BITS - 6), np.int64)
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value.view(np.uint64)
        for part in slices(batches):
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            at = (ids ^ (ids >> 17)) & ((1 << BITS) - 1)
            part = part.filter(pa.array(bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1))
            sets = [s for s in _sets(part) if len(s)] if part.num_rows else []
            if sets:
                data = [planes(np.diff(s, prepend=np.uint64(0))) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), pa.array(data, pa.binary())], ["set_id", "shingles"])

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.select("doc_id", "text").mapInArrow(pick, "set_id long, shingles binary").repartition(partitions, "set_id")


def _parts(weight: str):
    """How many parts keep the sum of ``weight`` near ROOM in each."""
    return F.ceil(F.sum(weight) / ROOM)


def verified(pairs: DataFrame, chosen: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with their Jaccard distance and whether they are linked.

    The sets ``a`` chosen from one list make up a block, and each ``b`` is sent once to a
    block that it is compared with.  Blocks are cut where either side's shingles pass ROOM.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        shingles = [np.cumsum(from_planes(x), dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        partners = [np.array(x or [], np.int64) for x in table.column("partners").to_pylist()]
        base = {i: s for i, s, p in zip(ids.tolist(), shingles, partners) if not len(p)}
        row, a = np.repeat(np.arange(len(ids)), [len(p) for p in partners]), np.concatenate(partners)
        order = np.argsort(a, kind="stable")
        row, a = row[order], a[order]
        distance, linked = np.zeros(len(a)), np.zeros(len(a), bool)
        starts = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))) if len(a) else []
        for i, j in zip(starts, [*starts[1:], len(a)]):
            own, others = base[int(a[i])], [shingles[k] for k in row[i:j]]
            lengths, every = np.array([len(s) for s in others]), np.concatenate(others)
            at = np.minimum(np.searchsorted(own, every), len(own) - 1)
            common = np.add.reduceat((own[at] == every).astype(np.int64), np.cumsum(lengths) - lengths)
            union = len(own) + lengths - common
            distance[i:j], linked[i:j] = 1 - common / union, 100 * common >= PERCENT * union
        return pa.table({"a": a, "b": ids[row], "distance": distance, "linked": linked})

    homes = chosen.join(pairs, "a", "left_semi").groupBy("a", "a_n").agg(F.min("list_id").alias("home"))
    cuts = homes.groupBy("home").agg(_parts("a_n").alias("cuts"))
    blocks = homes.join(cuts, "home").select("a", "home", F.pmod(F.xxhash64("a"), F.col("cuts")).alias("cut")).checkpoint()
    met = pairs.join(blocks, "a").groupBy("home", "cut", "b", "n").agg(F.collect_list("a").alias("partners")).checkpoint()
    chunks = met.groupBy("home", "cut").agg(_parts("n").alias("chunks"))
    left = blocks.join(chunks, ["home", "cut"]).select("home", "cut", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"), F.col("a").alias("set_id"), F.lit(None).cast("array<long>").alias("partners"))
    right = met.join(chunks, ["home", "cut"]).select("home", "cut", F.pmod(F.xxhash64("b"), F.col("chunks")).alias("chunk"), F.col("b").alias("set_id"), "partners")
    sent = left.union(right).join(sets, "set_id").select("home", "cut", "chunk", "set_id", "partners", "shingles")
    return sent.groupBy("home", "cut", "chunk").applyInArrow(compare, "a long, b long, distance double, linked boolean")


def _ranked(rows: DataFrame, most: int, *order) -> DataFrame:
    """Up to ``most`` rows of each list, as the sets (a) to compare its others with."""
    place = F.row_number().over(Window.partitionBy("list_id").orderBy(*order, "set_id"))
    chosen = rows.withColumn("place", place).where(F.col("place") <= most)
    return chosen.select("list_id", F.col("set_id").alias("a"), *(F.col(c).alias(f"a_{c}") for c in ("n", "before", "component", "distance")))


def link_sets(docs: DataFrame, members: DataFrame, lists: DataFrame) -> DataFrame:
    """Component of every set that shares a list: columns node and component.

    Each list is first compared with the set that shares most with others, then the sets
    still apart with some of the list's largest group, and last everything still apart
    with the whole list.  Jaccard distance obeys the triangle inequality, so two sets whose
    distances to the list's first set differ by more than a link allows are not compared.
    """
    lists = lists.withColumn("distance", F.lit(None).cast("double")).checkpoint()
    one_document = members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = stored_sets(docs, one_document.join(lists, "set_id", "left_semi")).checkpoint()
    labels = docs.sparkSession.createDataFrame([], "node long, component long")
    columns, turn = lists.columns, 0
    different = F.expr("before + a_before + abs((n - before) - (a_n - a_before))")
    while True:
        placed = lists.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        groups = placed.groupBy("list_id", "component").count().groupBy("list_id").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
        lists = placed.join(groups.where("groups > 1"), "list_id").checkpoint()
        if lists.isEmpty():
            return labels
        apart = lists.where("component <> largest")
        if turn == 0:
            chosen = _ranked(lists, 1, F.desc("shared"))
        elif turn == 1:
            chosen = _ranked(lists.where("component = largest"), 16, F.desc("shared"))
        else:
            chosen = _ranked(apart, 16**turn, F.xxhash64("set_id"))
        chosen = chosen.checkpoint()
        pairs = (
            (apart if turn == 1 else lists)
            .join(chosen, "list_id")
            .where("component <> a_component")
            .where(F.least("n", "a_n") * 100 >= F.greatest("n", "a_n") * PERCENT)
            .where(different * (100 + PERCENT) <= (F.col("n") + F.col("a_n")) * (100 - PERCENT))
            .where(F.coalesce(F.abs(F.col("distance") - F.col("a_distance")) <= 1 - PERCENT / 100 + 1e-9, F.lit(True)))
            .select("a", F.col("set_id").alias("b"), "n")
            .distinct()
        )
        compared = verified(pairs.checkpoint(), chosen, sets).checkpoint()
        labels = connected_components(labels.toDF("a", "b").union(compared.where("linked").select("a", "b")))
        if turn == 0:
            first = lists.drop("distance").join(chosen.select("list_id", "a"), "list_id")
            known = compared.select("a", F.col("b").alias("set_id"), "distance")
            lists = first.join(known, ["a", "set_id"], "left").withColumn("distance", F.when(F.col("a") == F.col("set_id"), 0.0).otherwise(F.col("distance")))
        elif turn > 1:
            lists = lists.join(chosen.select("list_id", F.col("a").alias("set_id")), ["list_id", "set_id"], "left_anti")
        lists = lists.select(*columns)
        turn += 1


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links, the document's own included."""
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    shards = shard_count(docs)
    members, common = measure(docs)
    boundary = choose_boundary(members)
    labels = link_sets(docs, members, inverted_lists(docs, common, boundary, shards))
    placed = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, sf_dir))
