"""Near-duplicate documents: circulant MinHash proposes groups, full shingle sets confirm links.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is 0.75 or
more; a component is everything reachable over links. Steps:

1. One pass makes each text's set digest and its MinHash signature. The signature needs only two
   permutations: the first scatters the shingles over a circle of 2**32 places, the second ranks
   the places, and coordinate k is the least rank after turning the circle by k steps. ``BANDS``
   bands of ``ROWS`` coordinates give the keys; a pair at 0.75 shares none with chance 2e-5.
2. Equal sets collapse to their smallest id, with partial aggregation before the shuffle.
3. Documents that share a band key, directly or through others, form a family. Each key links its
   documents to its smallest id only, so a key held by many documents makes as many rows, not pairs. A document then
   links all ids that its keys lead to with the smallest of them, which leaves about one link each.
4. Only families' texts are read again. Small families are packed into groups of about
   ``GROUP_SHINGLES`` shingles; a larger one is cut into blocks, and each pair of blocks is a group,
   so no task holds a whole large family. In a group, exact intersections decide (``set_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.llm.frames import connected, sized, stored
from basketlane.llm.text_arrays import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
ROWS = 5
BANDS = 40
GROUP_SHINGLES = 1_500_000

_MARK = "n long, set_a long, set_b long, bands array<long>"


def ranked(places: np.ndarray) -> np.ndarray:
    """The second permutation: the rank of each of the 2**32 places."""
    x = places * np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(shingles: np.ndarray, starts: np.ndarray, rows: int = ROWS, bands: int = BANDS) -> np.ndarray:
    """Band keys (sets x bands) of non-empty sets, given one after another from ``starts`` on."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    turn = 2**32 // (rows * bands)
    keys = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat(ranked(places + np.uint32(k * turn)), starts)
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        keys[:, band] = key
    return keys


def set_marks(texts: pa.Array) -> pa.Array:
    """For each text: the size and a 128-bit digest of its shingle set, and its band keys."""
    n, a, b, keys = [], [], [], []
    for shingles, at in shingle_sets(texts, SHINGLE_WORDS):
        size = np.diff(at)
        full = size > 0
        digests = np.zeros((2, len(size)), np.uint64)
        if full.any():
            starts = at[:-1][full]
            digests[0, full] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            digests[1, full] = np.add.reduceat(mix(shingles * np.uint64(3)), starts)
            keys.append(band_keys(shingles, starts).ravel())
        n.append(size)
        a.append(digests[0])
        b.append(digests[1])
    join = lambda parts: np.concatenate([*parts, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    n = join(n)
    ends = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
    bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(join(keys)))
    return pa.StructArray.from_arrays([pa.array(n), pa.array(join(a)), pa.array(join(b)), bands], ["n", "set_a", "set_b", "bands"])


def packed_set(texts: pa.Array) -> pa.Array:
    """Each text's shingle hashes as bytes."""
    return pa.array(
        [
            shingles[a:b].tobytes()
            for shingles, at in shingle_sets(texts, SHINGLE_WORDS)
            for a, b in zip(at[:-1], at[1:], strict=True)
        ],
        pa.binary(),
    )


def set_links(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set, the index of the first set in its component of the exact similarity graph.

    A set can only be linked to one that holds some of its rarest quarter of elements, so most sets
    are settled without a comparison. For the rest, one count over the lists of all elements gives
    the exact intersections with every other set at once. Sets already joined aren't looked at again.
    """
    size = np.array([len(s) for s in sets], np.int64)
    _, code, held_by = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    code = code.astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), size)[np.argsort(code, kind="stable")]
    first = np.cumsum(held_by) - held_by

    def owners(elements: np.ndarray) -> np.ndarray:
        """The sets that hold each of the elements, one list after another."""
        n = held_by[elements]
        return owner[np.repeat(first[elements] - (np.cumsum(n) - n), n) + np.arange(n.sum())]

    codes = np.split(code, np.cumsum(size)[:-1])
    label = np.arange(len(sets))
    for x, own in enumerate(codes):
        if not len(own):
            continue
        rarest = own[np.argsort(held_by[own], kind="stable")]
        prefix = rarest[: len(own) - (percent * len(own) + 99) // 100 + 1]
        prefix = prefix[held_by[prefix] > 1]
        if not len(prefix) or (label[owners(prefix)] == label[x]).all():
            continue
        shared = np.bincount(owners(own[held_by[own] > 1]), minlength=len(sets))
        shared[x] = size[x]
        linked = np.flatnonzero((100 * shared >= percent * (size + size[x] - shared)) & (shared > 0))
        joined = np.unique(label[linked])
        label[np.isin(label, joined)] = joined[0]
    return label


def _links_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    ids = rows["id"].to_numpy()
    label = set_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
    other = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[other], "b": ids[label[other]]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable), ``kept``.

    ``kept`` is true for the document whose id names the component. A null or blank text has no
    shingles and is linked with nothing. Rows that repeat an id count as one document in the graph
    and each get a row. A null id has a null component and is kept. Ids are integers.
    """
    marks = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.arrow_udf(set_marks, _MARK)(text_col).alias("m")).select("id", "m.*"))
    same_set = ["set_a", "set_b", "n"]
    sets = stored(
        marks.where("n > 0 and id is not null")
        .groupBy(*same_set)
        .agg(F.min("id").alias("rep"), F.any_value("bands").alias("bands"))
    )
    keys = sets.select("rep", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("b"), F.max("rep").alias("top")).where("b < top").select("key", "b")
    heads = keys.join(shared, "key").groupBy("rep").agg(F.collect_set("b").alias("heads"))  # at most one per band
    star = heads.select(F.explode(F.array_union("heads", F.array("rep"))).alias("a"), F.array_min("heads").alias("b"))
    family = connected(star.where("a != b").distinct())
    label = _confirmed(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), sets, family)
    rep = sets.select(*same_set, "rep").join(label.withColumnRenamed("id", "rep"), "rep", "left")
    rep = rep.select(*same_set, F.coalesce("label", "rep").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return marks.join(rep, same_set, "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose component has a smaller id; of rows with the same id one stays."""
    groups = stored(near_duplicates(docs, id_col, text_col).select(F.col("doc_id").alias("__id"), "kept"))
    dropped = groups.where("not kept").select("__id").distinct()
    repeated = stored(groups.where("kept and __id is not null").groupBy("__id").count().where("count > 1").select("__id"))
    same = F.col(id_col) == F.col("__id")
    left = docs.join(sized(stored(dropped)), same, "left_anti")
    if not repeated.limit(1).count():
        return left
    once = left.join(sized(repeated), same, "left_semi").dropDuplicates([id_col])
    return left.join(sized(repeated), same, "left_anti").unionByName(once)


def _confirmed(docs: DataFrame, sets: DataFrame, family: DataFrame) -> DataFrame:
    """(id, label) of the documents with links that their full sets confirm."""
    member = stored(family.join(sets.select(F.col("rep").alias("id"), "n"), "id"))
    sizes = member.groupBy("label").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    packs = max(1, -(-(member.agg(F.sum("n")).first()[0] or 0) // GROUP_SHINGLES))
    block = F.pmod(F.xxhash64("id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    member = stored(
        member.join(sizes, "label")
        .select("id", "label", "blocks", block.alias("own"), other.alias("other"))
        .select(
            "id",
            F.when(F.col("blocks") > 1, F.col("label")).alias("part"),
            F.when(F.col("blocks") > 1, F.least("own", "other")).otherwise(F.pmod(F.xxhash64("label"), F.lit(packs))).alias("i"),
            F.when(F.col("blocks") > 1, F.greatest("own", "other")).otherwise(-1).alias("j"),
        )
    )
    links = stored(
        docs.join(sized(member), "id")
        .select("part", "i", "j", "id", F.arrow_udf(packed_set, "binary")("text").alias("shingles"))
        .groupBy("part", "i", "j")
        .applyInPandas(_links_in_group, "a long, b long")
    )
    in_blocks = member.where("part is not null").limit(1).count()
    if in_blocks or links.groupBy("a").count().where("count > 1").limit(1).count():
        return connected(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("label"))
