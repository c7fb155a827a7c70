"""Links near-duplicate embeddings by NN-descent on a neighbour graph.

The graph starts from the leaves of a few random hyperplane cuts. Rounds then
compare the neighbours of each vector with each other, as neighbours of
neighbours are likely neighbours, until hardly any link is new. A list keeps
its best entries and grows by every further one above the threshold, so a
crowded neighbourhood is never cut short.

Vectors that are linked, but far from all others, have few neighbours in
common. So in the first round some vectors serve as hubs: each has many vectors
from its surroundings on its list, and each vector is on the lists of several.

Some vectors get a made-up partner just above the threshold before the search.
An audit compares these partners, and other vectors, with the whole table;
while it misses links, more leaves and rounds are added. Partners count nowhere
else.

The search moves vectors as 16-bit numbers, whose cosines are off by less than
``MARGIN``; pairs that close to the threshold are settled in double precision.

Dense families would have too many links to list. They are found first, in a
sample; a member lies close to its family's centre, so all its links lie within
twice that angle. These are counted block by block, and only the counts kept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrow_text import packed
from adtally.llm.components import connected_components
from adtally.storage import run_dir

#: Vectors in a leaf on average, and cuts that the graph starts from.
LEAF, CUTS = 96, 3
#: Neighbours through which others are sought, and rounds of that at most.
NEIGHBOURS, ROUNDS = 16, 12
#: Neighbours that a vector takes from one comparison, besides all its links.
BEST = 4
#: Vectors of a list that are compared at once.
MET = 1024
#: Rounds end when a smaller share of the links is new.
CHANGED = 0.01
#: Vectors that get a partner, and others that are audited with them.
PARTNERS, AUDITED = 512, 512
#: The share of its links that must have been found for an audited vector on average.
RECALL = 0.99
#: Bound of the error of a cosine of 16-bit vectors.
MARGIN = 0.0011
#: One vector in so many is sampled for families, up to a number; a family has so many sampled members.
SAMPLED, LARGEST_SAMPLE, MEMBERS = 64, 1 << 16, 16
#: Vectors on each side of a comparison that one task makes.
BLOCK = 8192
#: Attempts before the result is refused.
ATTEMPTS = 8

_EDGES = "a long, b long, cosine double"
_SHORT = "id long, unit binary"


def _unit_vectors(column: pa.Array) -> list[bytes | None]:
    """Vectors of length 1 as bytes of doubles; None where null, zero or with a part that is no number."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_pylist()
    values = column.flatten().to_numpy(zero_copy_only=False)  # nulls are NaN
    found, start = [], 0
    for n in lengths:
        vector, start = values[start:start + n], start + n
        largest = np.abs(vector).max(initial=0)
        if not 0 < largest < np.inf:
            found.append(None)
            continue
        vector = vector / largest
        found.append((vector / np.sqrt(vector @ vector)).tobytes())
    return found


def _edges(a: np.ndarray, b: np.ndarray, cosines: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosines.astype(np.float64))],
                                      ["a", "b", "cosine"])


def _compare(least: float, best: int):
    """Compares all vectors of a leaf, or those of its two blocks: pairs from ``least`` on, and the ``best`` of each."""
    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        units = _short_matrix(table["unit"].take(pa.array(first)).to_pylist())
        blocks = None if table["x"][0] == table["y"][0] else table["block"].to_numpy()[first]
        found = []
        for start in range(0, len(ids), 1024):
            cosines = units[start:start + 1024] @ units.T
            rows = np.arange(len(cosines))
            cosines[rows, rows + start] = -2
            if blocks is not None:
                cosines[blocks[start:start + 1024, None] == blocks] = -2
            keep = cosines >= least
            if best and len(ids) > 1:
                top = np.argpartition(cosines, -min(best, len(ids) - 1), axis=1)[:, -min(best, len(ids) - 1):]
                keep[rows[:, None], top] = True
            a, b = np.nonzero(keep & (cosines > -2))
            found.append(_edges(ids[start + a], ids[b], cosines[a, b]))
        return pa.Table.from_batches(found)
    return compare


def _short_matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float16).reshape(len(units), -1).astype(np.float32)


def _shortened(points: DataFrame) -> DataFrame:
    """The vectors as 16-bit numbers."""
    def shorten(batches):
        for batch in batches:
            units = [np.frombuffer(u, np.float64).astype(np.float16).tobytes() for u in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(units, pa.binary())], ["id", "unit"])
    return points.select("id", "unit").mapInArrow(shorten, _SHORT)


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _centres(points: DataFrame, count: int, least: float) -> list[tuple[int, bytes]]:
    """Sampled vectors, no two of them linked, that have many others of the sample around them."""
    every = max(SAMPLED, -(-count // LARGEST_SAMPLE))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id", "unit").toArrow().to_pydict()
    centres = []
    for dim in {len(u) for u in sample["unit"]}:
        at = [i for i, u in enumerate(sample["unit"]) if len(u) == dim]
        units = _matrix([sample["unit"][i] for i in at])
        around = np.concatenate([(units[a:a + 256] @ units.T >= least).sum(axis=1) for a in range(0, len(at), 256)])
        free = around >= MEMBERS
        for i in np.argsort(-around, kind="stable")[:free.sum()]:
            if free[i]:
                free &= units @ units[i] < least
                centres.append((sample["id"][at[i]], sample["unit"][at[i]]))
    return centres


def _place(points: DataFrame, centres: list[tuple[int, bytes]], least: float) -> DataFrame:
    """Adds to each vector its ``family``, the nearest centre if linked, and all centres whose members it may link."""
    shared = points.sparkSession.sparkContext.broadcast(centres)
    reach = 2 * least * least - 1 - 1e-9 if least > 0 else -2

    def place(batches):
        for batch in batches:
            units = batch.column("unit").to_pylist()
            family, near = [None] * len(units), [[] for _ in units]
            for dim in {len(u) for u in units} & {len(u) for _, u in shared.value}:
                own = [c for c in shared.value if len(c[1]) == dim]
                ids, middle = np.array([c[0] for c in own]), _matrix([c[1] for c in own])
                rows = [i for i, u in enumerate(units) if len(u) == dim]
                for a in range(0, len(rows), 512):
                    part = rows[a:a + 512]
                    cosines = _matrix([units[i] for i in part]) @ middle.T
                    for i, nearest, line in zip(part, cosines.argmax(axis=1), cosines):
                        family[i] = int(ids[nearest]) if line[nearest] >= least else None
                        near[i] = ids[line >= reach].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("unit"), batch.column("copies"), pa.array(family, pa.int64()),
                 pa.array(near, pa.list_(pa.int64()))], ["id", "unit", "copies", "family", "near"])

    return points.select("id", "unit", "copies").mapInArrow(
        place, "id long, unit binary, copies long, family long, near array<long>")


def _family_links(placed: DataFrame, least: float) -> DataFrame:
    """``id, centre, others``: parts of the number of links that have a family's member at one end or both.

    Members are linked with their centre, so whoever links a member is joined with the centre.
    """
    around = placed.select("id", "unit", "copies", "family", F.explode("near").alias("centre"))
    member = F.coalesce(F.col("family") == F.col("centre"), F.lit(False))
    sizes = around.groupBy("centre").agg(F.ceil(F.count_if(member) / BLOCK).alias("rows"),
                                         F.ceil(F.count("*") / BLOCK).alias("columns"))
    around = around.join(sizes, "centre").withColumn("member", member)
    part = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), n)
    kept = ["centre", "id", "unit", "copies", "family"]
    rows = around.where("member").select(*kept, F.lit(True).alias("row"), part("rows").alias("x"),
                                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("y"))
    columns = around.where("rows > 0").select(
        *kept, F.lit(False).alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("x"),
        part("columns").alias("y")).select(*rows.columns)

    def count(table):
        row = table["row"].to_numpy()
        ids, copies, units = table["id"].to_numpy(), table["copies"].to_numpy(), _matrix(table["unit"].to_pylist())
        others = np.zeros(len(ids), np.int64)
        linked = np.zeros(len(ids), bool)
        a, b = np.flatnonzero(row), np.flatnonzero(~row)
        for first in range(0, len(a), 512):
            x = a[first:first + 512]
            close = (units[x] @ units[b].T >= least) & (ids[x][:, None] != ids[b])
            others[x] = close @ copies[b]
            others[b] += copies[x] @ close
            linked[b] |= close.any(axis=0)
        linked[a] = others[a] > 0
        # A member of any family has its links counted as a row, among all that is near its own centre.
        others[~row & np.asarray(table["family"].is_valid())] = 0
        return pa.table({"id": ids[linked], "centre": table["centre"].to_numpy()[linked], "others": others[linked]})

    return rows.union(columns).groupBy("centre", "x", "y").applyInArrow(count, "id long, centre long, others long")


def _leaves(points: DataFrame, count: int, seed: int) -> DataFrame:
    """Each vector once per cut, with the leaf that ``seed`` and the cut's hyperplanes put it in.

    A large leaf is dealt over blocks, and its vectors are repeated for every
    pair ``x, y`` of blocks, so that no task compares a whole crowd.
    """
    bits = max(0, int(np.ceil(np.log2(max(1, count / LEAF)))))

    def sides(batch):
        units = batch.column("unit").to_pylist()
        for dim in {len(u) for u in units}:
            rows = np.array([i for i, u in enumerate(units) if len(u) == dim])
            vectors = _short_matrix([units[i] for i in rows])
            for k in range(CUTS):
                planes = np.random.default_rng((seed, k, dim)).standard_normal((vectors.shape[1], bits))
                yield k * 1_000_003 + dim, rows, (vectors @ planes.astype(np.float32) > 0) @ (1 << np.arange(bits, dtype=np.int64))

    def tally(batches):
        for batch in batches:
            for cut, _, side in sides(batch):
                found, n = np.unique(side.astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([cut] * len(found), pa.int64()), pa.array(found), pa.array(n)],
                                                 ["cut", "side", "n"])

    crowded = (points.select("unit").mapInArrow(tally, "cut long, side long, n long").groupBy("cut", "side")
               .agg(F.ceil(F.sum("n") / BLOCK).alias("blocks")).where("blocks > 1").collect())
    large = {(leaf.cut, leaf.side): leaf.blocks for leaf in crowded}

    def deal(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            for cut, rows, side in sides(batch):
                side = side.astype(np.int64)
                blocks = np.array([large.get((cut, x), 1) for x in side.tolist()]) if large else np.ones(len(side), int)
                block = ids[rows].astype(np.int64) % blocks
                for other in range(blocks.max()):
                    kept = np.flatnonzero(blocks > other)
                    part = batch.take(pa.array(rows[kept]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cut] * len(kept), pa.int64()), pa.array(side[kept]),
                         pa.array(np.minimum(block[kept], other)), pa.array(np.maximum(block[kept], other)),
                         pa.array(block[kept]), part.column("id"), part.column("unit")],
                        ["cut", "side", "x", "y", "block", "id", "unit"])

    return points.select("id", "unit").mapInArrow(
        deal, "cut long, side long, x long, y long, block long, id long, unit binary")


def _hubs(points: DataFrame, count: int, seed: int) -> DataFrame:
    """``a, b``: hubs and the vectors on their lists, which hold the hub itself, too.

    The vectors nearest to the same two of some random directions share a hub,
    which is one of them. Linked vectors mostly have the same nearest
    directions, also among many. Other directions give each vector further hubs.
    """
    width = max(1, round((count / LEAF) ** 0.5))
    hubs = int(np.ceil(0.75 * np.log2(max(2, count))))
    # Directions are seen from the middle, as vectors may all lean to one side.
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // 1000))) == 0).select("unit").limit(4000).collect()
    middle = {dim: _short_matrix([r.unit for r in sample if len(r.unit) == dim]).mean(axis=0)
              for dim in {len(r.unit) for r in sample}}

    def place(batches):
        for batch in batches:
            ids, units = batch.column("id").to_numpy(), batch.column("unit").to_pylist()
            for dim in {len(u) for u in units}:
                rows = np.array([i for i, u in enumerate(units) if len(u) == dim])
                vectors = _short_matrix([units[i] for i in rows])
                vectors -= middle.get(dim, np.float32(0))
                random = np.random.default_rng((seed, dim))
                for k in range(hubs):
                    one, two = ((vectors @ random.standard_normal((vectors.shape[1], width), np.float32)).argmax(axis=1)
                                for _ in range(2))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), k * 1_000_003 + dim)), pa.array(one * width + two), pa.array(ids[rows])],
                        ["cut", "side", "b"])

    placed = points.select("id", "unit").mapInArrow(place, "cut long, side long, b long")
    chosen = placed.groupBy("cut", "side").agg(F.min_by("b", F.xxhash64("b", "cut")).alias("a"))
    return placed.join(chosen, ["cut", "side"]).select("a", "b")


def _limit(turn: int):
    """Length of a list in a turn: one that is full of links doubles each time, to see beyond close copies."""
    return F.greatest(F.lit(NEIGHBOURS), F.least("links", F.lit(NEIGHBOURS << max(turn, 0))))


def _merged(edges: DataFrame, found: DataFrame, turn: int, least: float, path: str) -> DataFrame:
    """Adds what a turn found to the lists, stored anew; ``turn`` tells when an entry came in."""
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("b"))
    (edges.select("a", "b", "cosine", "turn").union(found.withColumn("turn", F.lit(turn))).repartition("a")
     .groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("turn").alias("turn"))
     .withColumns({"n": F.row_number().over(nearest),
                   "links": F.count_if(F.col("cosine") >= least).over(Window.partitionBy("a"))})
     .where((F.col("n") <= NEIGHBOURS) | (F.col("cosine") >= least)).write.parquet(path))
    return edges.sparkSession.read.parquet(path)


def _descend(edges: DataFrame, points: DataFrame, least: float, turn: int, hubs: DataFrame | None = None) -> DataFrame:
    """Compares the neighbours of every vector with each other, unless both were there in the turn before.

    Gives the pairs from ``least`` on and the ``BEST`` of those that are nearer than the last of a list's entries.
    The lists of ``hubs`` are compared, too.
    """
    new = (F.col("turn") == turn - 1) | (F.col("n") > _limit(turn - 1))
    lists = edges.where(F.col("n") <= _limit(turn)).withColumn("new", new)
    both = lists.select("a", "b", "new").union(lists.select("b", "a", "new"))
    if hubs is not None:
        both = both.union(hubs.select("a", "b", F.lit(True)))
    both = both.groupBy("a", "b").agg(F.max("new").alias("new"))
    # Long lists are met in parts, dealt anew in every turn.
    sizes = both.groupBy("a").agg(F.ceil(F.count("*") / MET).alias("parts"), F.max("new").alias("any"))
    met = (both.join(sizes.where("any"), "a")
           .select("a", F.pmod(F.xxhash64("b", F.lit(turn)), "parts").alias("part"), F.col("b").alias("id"),
                   (F.col("new") | (F.col("parts") > 1)).alias("new")))
    last = edges.where(F.col("n") == NEIGHBOURS).select(F.col("a").alias("id"), F.col("cosine").alias("last"))
    members = points.join(last, "id", "left").select("id", "unit", F.coalesce("last", F.lit(-1.5)).alias("last"))

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = np.stack((table["a"].to_numpy(), table["part"].to_numpy()), axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(cuts):
                yield from lists_of(table.slice(0, int(cuts[-1])), cuts)
                table = table.slice(int(cuts[-1]))
            held = table
        if held is not None and held.num_rows:
            yield from lists_of(held, np.array([held.num_rows]))

    def lists_of(table, ends):
        ids, units, last = table["id"].to_numpy(), table["unit"].to_pylist(), table["last"].to_numpy()
        fresh, out, start = table["new"].to_numpy(), [], 0
        for end in ends:
            if len({len(u) for u in units[start:end]}) == 1 and end - start > 1:
                vectors, own, is_new = _short_matrix(units[start:end]), ids[start:end], fresh[start:end]
                cosines = vectors @ vectors.T
                np.fill_diagonal(cosines, -2)
                cosines[~(is_new[:, None] | is_new)] = -2
                near = cosines > np.minimum(last[start:end], least)[:, None]
                if len(own) > BEST:
                    near &= cosines >= np.minimum(np.partition(cosines, -BEST, axis=1)[:, -BEST], least)[:, None]
                a, b = np.nonzero(near)
                out.append((own[a], own[b], cosines[a, b]))
            start = end
        if out:
            a, b, cosines = map(np.concatenate, zip(*out))
            _, first = np.unique(np.stack((a, b), axis=1), axis=0, return_index=True)
            yield _edges(a[first], b[first], cosines[first])

    return (met.join(members, "id").repartition("a").sortWithinPartitions("a", "part")
            .select("a", "part", "id", "new", "last", "unit").mapInArrow(compare, _EDGES))


def _partners(points: DataFrame, least: float) -> list[tuple[int, bytearray]]:
    """Made-up vectors, each linked with one of ``points``; their ids are not in use."""
    low, high = points.agg(F.min("id"), F.max("id")).first()
    chosen = points.select("id", "unit").orderBy(F.xxhash64("id"), "id").limit(PARTNERS).collect()
    first = low - PARTNERS if chosen and low - PARTNERS >= -1 << 63 else (high or 0) + 1
    cosine, made = min(1.0, least + 2 * MARGIN), []
    for i, row in enumerate(chosen):
        unit = np.frombuffer(row.unit, np.float64)
        aside = np.random.default_rng(i).standard_normal(len(unit))
        aside -= (aside @ unit) * unit
        if len(unit) > 1:
            made.append((first + i, bytearray((cosine * unit + np.sqrt(1 - cosine ** 2) * aside
                                               / np.linalg.norm(aside)).tobytes())))
    return made


def _missed(points: DataFrame, edges: DataFrame, least: float, partners: Sequence[int] = ()) -> float:
    """The share of its links that ``edges`` lacks for an audited vector that has any, on average.

    ``partners`` and as many others as ``AUDITED`` are compared with all. Every
    vector counts alike, so a crowded neighbourhood does not hide lost pairs.
    """
    own = F.col("id").isin(list(partners))
    chosen = points.select("id", "unit").orderBy(~own, F.xxhash64("id"), "id").limit(len(partners) + AUDITED)
    chosen = chosen.toArrow().to_pydict()
    audited = points.sparkSession.sparkContext.broadcast((np.array(chosen["id"], np.int64), chosen["unit"]))

    def search(batches):
        ids, units = audited.value
        for batch in batches:
            others = batch.column("unit").to_pylist()
            for dim in {len(u) for u in others} & {len(u) for u in units}:
                a, b = (np.array([i for i, u in enumerate(x) if len(u) == dim]) for x in (units, others))
                table = _matrix([others[i] for i in b])
                for part in np.split(a, range(512, len(a), 512)):
                    x, y = np.nonzero(_matrix([units[i] for i in part]) @ table.T >= least)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part[x]]), pa.array(batch.column("id").to_numpy()[b[y]])], ["a", "b"])

    true = points.select("id", "unit").mapInArrow(search, "a long, b long").where("a <> b")
    found = edges.select("a", "b").union(edges.select("b", "a")).distinct().withColumn("found", F.lit(1))
    return (true.join(found, ["a", "b"], "left").groupBy("a").agg((1 - F.count("found") / F.count("*")).alias("missed"))
            .agg(F.avg("missed")).first()[0] or 0.0)


def _settled(edges: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """``a, b`` of the edges whose cosine in double precision is ``least`` or more."""
    def exact(batches):
        for batch in batches:
            pairs = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
            linked = [np.frombuffer(x, np.float64) @ np.frombuffer(y, np.float64) >= least for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    close = edges.where(F.col("cosine") >= least - MARGIN)
    unsure = (close.where(F.col("cosine") < least + MARGIN)
              .join(points.select(F.col("id").alias("a"), F.col("unit").alias("x")), "a")
              .join(points.select(F.col("id").alias("b"), F.col("unit").alias("y")), "b"))
    return (close.where(F.col("cosine") >= least + MARGIN).select("a", "b")
            .union(unsure.select("a", "b", "x", "y").mapInArrow(exact, "a long, b long")))


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors of equal length are linked when their cosine, in double
    precision, is ``least`` or more. ``n_links`` counts the others linked
    directly, ``component_id`` is the smallest vec_id reachable by links, and
    ``kept`` marks that vector. Vectors that are null or zero, or hold a null
    or something other than a finite number, are linked with nothing. Equal
    vectors are compared once. Rows that repeat a vec_id should not occur.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "near-vectors")

    def prepare(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(_unit_vectors(batch.column("embedding")), pa.binary())],
                ["vec_id", "unit"])

    (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
     .mapInArrow(prepare, "vec_id long, unit binary").write.parquet(f"{folder}/units"))
    units = spark.read.parquet(f"{folder}/units")
    (units.where("unit is not null and vec_id is not null").groupBy("unit")
     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/points"))
    points = spark.read.parquet(f"{folder}/points")
    count = points.count()

    everything, families = points, spark.createDataFrame([], "id long, centre long, others long")
    if centres := _centres(points, count, least):
        _place(points, centres, least).write.parquet(f"{folder}/placed")
        placed = spark.read.parquet(f"{folder}/placed")
        _family_links(placed, least).write.parquet(f"{folder}/families")
        families = spark.read.parquet(f"{folder}/families")
        points = placed.where("family is null").select("id", "unit", "copies")
        count = points.count()

    partners = _partners(points, least)
    audited = points.select("id", "unit").union(spark.createDataFrame(partners, _SHORT))
    _shortened(audited).write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    edges, turn = spark.createDataFrame([], f"{_EDGES}, turn int"), 0
    for attempt in range(ATTEMPTS):
        grown = (_leaves(short, count, attempt).groupBy("cut", "side", "x", "y")
                 .applyInArrow(_compare(least - MARGIN, BEST), _EDGES))
        edges = _merged(edges, grown, turn, least - MARGIN, f"{folder}/edges-{turn}")
        hubs = _hubs(short, count, attempt)
        for turn in range(turn + 1, turn + 1 + ROUNDS):
            edges = _merged(edges, _descend(edges, short, least - MARGIN, turn, hubs), turn, least - MARGIN,
                            f"{folder}/edges-{turn}")
            hubs = None
            new, every = (edges.where(F.col("cosine") >= least - MARGIN)
                          .agg(F.count_if(F.col("turn") == turn), F.count("*")).first())
            if new <= CHANGED * every:
                break
        turn += 1
        missed = _missed(audited, edges, least, [i for i, _ in partners])
        if missed <= 1 - RECALL:
            break
    else:
        raise RuntimeError(f"{missed:.1%} of the links of an audited vector are still missing on average")

    if partners:
        made = partners[0][0], partners[-1][0]
        edges = edges.where(~F.col("a").between(*made) & ~F.col("b").between(*made))
    links = _settled(edges, points, least)
    # A link may have been seen from one end only.
    links = links.select("a", "b").union(links.select("b", "a")).distinct()
    degree = (links.join(points.select(F.col("id").alias("b"), "copies"), "b")
              .select(F.col("a").alias("id"), F.col("copies").alias("others")).union(families.select("id", "others"))
              .groupBy("id").agg(F.sum("others").alias("others")))
    joined = connected_components(links.union(families.select("id", "centre")), folder).withColumnRenamed("node", "id")
    found = (everything.join(degree, "id", "left").join(joined, "id", "left")
             .select("unit", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (units.join(found, "unit", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
