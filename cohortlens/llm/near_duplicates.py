"""Near-duplicate documents by SetSketch registers over word shingles.

Each register keeps the smallest of exponentially distributed hash values of a
document's shingles, truncated to a power of a base just above one. Registers
agree about as often as the sets overlap, and registers of two parts merge by
their maximum. Documents meet when all registers of one band agree; the joint
likelihood of both sketches then rates the pair, and full shingle sets confirm
it.

Large groups of copies stay cheap: equal sets collapse into one class, each
bucket is first tied to its most central member, and only members that this
leaves in different components are compared further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import words
from cohortlens.llm.components import connected_components
from cohortlens.llm.skew import join_spread
from cohortlens.llm.staging import stage
from cohortlens.sources.tables import read_table

SHINGLE_WORDS = 5
#: Documents link when 100 * intersection >= percent * union; this is the default.
PERCENT = 85
#: Of pairs at 80 percent, about 3 in 100,000 agree in no band.
BANDS, BAND_REGISTERS = 44, 7
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: Rates this many standard errors below the limit still go to the exact check.
MARGIN = 4.0
#: Buckets up to this size are compared by a join, larger ones in blocks.
JOIN_BUCKET, BLOCK = 64, 512

_MULTIPLIERS = np.random.default_rng(7_919).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def lowest_rate(percent: int) -> float:
    """Estimated similarity from which a pair may reach ``percent``."""
    limit = percent / 100
    return limit - MARGIN * math.sqrt(limit * (1 - limit) / REGISTERS)


def shingle_sets(texts: pa.Array, k: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the k-word shingles of each text (A-Z as a-z).

    A text of fewer words gives its whole word sequence as one; none gives none.
    """
    found = words.scan(texts)
    hashes = found.hashes(lower=True)
    windows = words.window_hashes(hashes, k)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        whole = b - a >= k or a == b
        sets.append(np.unique(windows[a:max(a, b - k + 1)] if whole
                              else words.window_hashes(hashes[a:b], b - a)))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers (rows: sets); an empty set has zeros."""
    out = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    live = np.array([len(s) > 0 for s in sets], dtype=bool)
    if live.any():
        every = np.concatenate(sets)
        first = np.concatenate([[0], np.cumsum([len(s) for s in sets if len(s)])[:-1]])
        smallest = np.stack([np.minimum.reduceat(every * m, first) for m in _MULTIPLIERS], axis=1)
        waiting = -np.log1p(-(smallest.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
        out[live] = np.clip(np.floor(1 - np.log(waiting) / math.log(BASE)), 0, TOP)
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal only if all registers of the band agree."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_REGISTERS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for j in range(BAND_REGISTERS):
        key = words.mix(key ^ parts[:, :, j]) + np.uint64(j)
    return key.view(np.int64)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, from both sketches and both sizes."""
    share = (size_a / (size_a + size_b))[:, None]
    other = 1 - share
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / other, other / share)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    up, down = chance(share - other * grid), chance(other - share * grid)
    fit = (above * np.log(up) + below * np.log(down)
           + (a.shape[1] - above - below) * np.log(np.maximum(1 - up - down, 1e-9)))
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.groups(batch):
            sets = shingle_sets(part.column("text"))
            found = registers(sets)
            total = lambda salt: [int(words.mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64))
                                  if len(s) else None for s in sets]
            keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(found).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(total(0), pa.int64()), pa.array(total(0x5DEECE66D), pa.int64()),
                 keys.cast(pa.list_(pa.int64())), pa.array([r.tobytes() for r in found], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.groups(batch):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def _likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series, percent: int) -> np.ndarray:
    unpack = lambda s: np.frombuffer(b"".join(s), dtype=np.uint16).reshape(-1, REGISTERS)
    return estimate_similarity(unpack(a), unpack(b), size_a.to_numpy(float), size_b.to_numpy(float)) >= lowest_rate(percent)


def _with_both(pairs: DataFrame, side: Callable[[str], DataFrame]) -> DataFrame:
    """Join what ``side`` gives for columns ``a`` and ``b``; one document may be in very many pairs."""
    pairs = stage(pairs, "pairs")  # read three times
    uses = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    return join_spread(join_spread(pairs, side("a"), "a", "b"), side("b"), "b", "a", uses)


def likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``a, b`` whose sketches allow the wanted similarity."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"),
                                     F.col("n_shingles").alias(f"size_{c}"))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            if len(x):
                yield x.loc[_likely(x.sketch_a, x.sketch_b, x.size_a, x.size_b, percent), ["a", "b"]]

    return _with_both(pairs, side).mapInPandas(keep, "a long, b long")


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets reach the wanted similarity."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = _with_both(pairs, side).select(
        "a", "b", (F.size("set_a") + F.size("set_b")).alias("total"),
        F.size(F.array_intersect("set_a", "set_b")).alias("common"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pair each member of a bucket with the member that shares most buckets with others."""
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centre = (members.join(weight, "id").groupBy("key")
              .agg(F.max(F.struct("weight", (-F.col("id")).alias("low"))).alias("top"), F.count(F.lit(1)).alias("n"))
              .select("key", "n", (-F.col("top.low")).alias("centre")))
    return join_spread(members.select("key", "id"), centre.drop("n"), "key", "id", centre).where("id != centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _first_common_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """First band in which each row of ``a`` agrees with the sketch ``b``."""
    same = (a == b).reshape(len(a), BANDS, BAND_REGISTERS).all(axis=2)
    return np.where(same.any(axis=1), same.argmax(axis=1), -1)


def _compare_block(x: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between different components of one block of a large bucket, one for each document and component.

    Partners are tried on their full sets, the likeliest first, until one is close enough.
    """
    sketch = np.frombuffer(b"".join(x.sketch), dtype=np.uint16).reshape(-1, REGISTERS)
    ids, component, own, size = (x[c].to_numpy() for c in ("id", "component", "own", "n_shingles"))
    sets, links, lowest = x.shingles.to_numpy(), [], lowest_rate(percent)
    common = np.flatnonzero((sketch == sketch[0]).reshape(len(x), BANDS, BAND_REGISTERS).all(axis=2).all(axis=0))
    for row in np.flatnonzero(own == x.i.iat[0]):
        others = np.flatnonzero((own == x.j.iat[0]) & (component != component[row])
                                & ((ids > ids[row]) | (own != own[row])))
        # A pair that also meets in an earlier band is compared there.
        others = others[np.isin(_first_common_band(sketch[others], sketch[row]), common)]
        if not len(others):
            continue
        rate = estimate_similarity(np.broadcast_to(sketch[row], (len(others), REGISTERS)), sketch[others],
                                   np.full(len(others), float(size[row])), size[others].astype(float))
        tied = set()
        for n in np.argsort(-rate, kind="stable"):
            if rate[n] < lowest:
                break
            other = others[n]
            if component[other] in tied:
                continue
            shared = size[row] + size[other] - len(np.union1d(sets[row], sets[other]))
            if 100 * shared >= percent * (size[row] + size[other] - shared):
                tied.add(component[other])
                links.append(sorted((ids[row], ids[other])))
    return pd.DataFrame(np.array(links, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal members of large buckets (``key, id, component``) to pairs of blocks ``i, j`` that hold all links still open.

    Members of a bucket's largest component need no comparison with each other.
    Only the rest visits every block, so a large group of copies with few outsiders
    is copied about once, not once per block.
    """
    sizes = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.select("key", F.col("all").alias("n"), F.col("main.component").alias("main"), blocks(F.col("all") - F.col("main.n")).alias("outer"),
                         blocks(F.col("main.n")).alias("inner"))
    inside, place = F.col("component") == F.col("main"), F.xxhash64("id")
    return (join_spread(rows, sizes.drop("n"), "key", "id", sizes)
            .withColumn("own", F.when(inside, F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("main", "outer", "inner", "other"))


def _split_links(members: DataFrame, component: DataFrame, sketches: DataFrame, sets: DataFrame,
                 percent: int) -> DataFrame:
    """Further links inside buckets whose members still lie in different components."""
    rows = members.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed = rows.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                    F.count(F.lit(1)).alias("n")).where("lo != hi")
    rows = stage(join_spread(rows, mixed.select("key"), "key", "id", mixed), "open-buckets")

    small = rows.where(F.col("n") <= JOIN_BUCKET)
    joined = small.alias("x").join(small.alias("y"), "key").where(
        "x.id < y.id and x.component != y.component").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()

    large = (_in_blocks(rows.where(F.col("n") > JOIN_BUCKET))
             .join(sketches.select(F.col("doc_id").alias("id"), "sketch", "n_shingles"), "id")
             .join(sets.withColumnRenamed("doc_id", "id"), "id"))
    blockwise = large.groupBy("key", "i", "j").applyInPandas(lambda x: _compare_block(x, percent), "a long, b long")
    return confirmed_pairs(likely_pairs(joined, sketches, percent), sets, percent).unionByName(blockwise).distinct()


def group_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate groups over ``doc_id, text``: ``doc_id, n_shingles, component_id, kept``.

    Documents link when their shingle sets overlap by at least ``percent``. One row per input row. Texts that are null or hold no word link with
    nothing. Rows that repeat an id count as one document. A null id links with
    nothing and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"),
        "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stage(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    chosen = usable.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    keys = chosen.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))
    shared = stage(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    members = stage(join_spread(keys, shared, "key", "id", shared), "buckets")
    sets = stage(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "sets")

    chosen = chosen.dropDuplicates(["doc_id"])
    links = stage(confirmed_pairs(likely_pairs(_central_pairs(members), chosen, percent), sets, percent), "links")
    more = stage(_split_links(members, connected_components(links), chosen, sets, percent), "links")
    # Repeated ids can tie classes together even without a link.
    twins = usable.join(classes, ["set_a", "set_b"]).where("doc_id != class_id").groupBy("doc_id").agg(
        F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a != b").select("a", "b")
    component = connected_components(links.unionByName(more).unionByName(twins))

    of_class = classes.join(component.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(of_class, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document; one document of each group is kept."""
    return group_documents(read_table(spark, root, "documents"), 85)


def one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each near-duplicate group.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = stage(group_documents(docs, percent).select("doc_id", "kept"), "groups").where("doc_id is not null")
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    singles = docs.join(gone.unionByName(repeated), "doc_id", "left_anti").select(*docs.columns)
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*docs.columns))
    twins = docs.join(repeated, "doc_id", "left_semi").withColumn("_number", number).where("_number = 1")
    return singles.unionByName(twins.select(*docs.columns))
