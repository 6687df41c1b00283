"""Near-duplicate documents: an exact Jaccard join of word-shingle sets that skips by set relations.

Sets are ordered from rare to frequent shingles.  Two sets with a Jaccard similarity of 0.8 share one
of the first fifth, so only those stand in an index from shingle to sets.  Index lists are sorted by set
size and position, and parts that cannot reach the threshold are skipped.

A long list mostly holds copies of one text.  It is answered through one of its sets, the pivot: all are
compared with it, and then with the set closest to it.  The answers of the others follow: pairs within a component
that is already known need no comparison.  The sets still outside are described by what their family's centre lacks;
they can be linked only with sets that share some of that or are smaller than the centre (see :func:`unexplained`).
Thus the work grows with the number of copies, not with its square, and no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.components import components
from trendlens.llm.texts import mixed, pieces, saved, shingles, text_bytes, words
from trendlens.sources.tables import read_table

COUNTERS = 1 << 24
SHORT = 12  #: sets in an index list of which all pairs are taken
LIST_SPLIT = 20  #: an index list is dealt to several tasks if its shingle occurs more than 2**20 times
POSTINGS_PER_TASK = 500_000
BINS, FULL = 256, 255
SAMPLED = 101  #: members of a family that its centre is made from
FARTHEST = 0.2 + 1e-9  #: Jaccard distance of linked sets, with room for rounding
_BLOCKS = 1 << 10
_REST_BITS = 18  #: with the counter's number less the block's they make 32 bits


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How frequent shingles are: 0 for those that all texts hold at most :data:`SHORT` times, else the bits that their number takes.

    The order of shingles in sets rests on it, so unrelated texts rarely meet in an index list.  All shingles are counted,
    told apart by 42 bits of their hashes.  The result has one byte for each of :data:`COUNTERS` hashes,
    that of the most frequent shingle there, and so its size does not depend on the texts.
    """

    def blocks(keys: np.ndarray) -> pa.RecordBatch:
        slot, rest = keys & np.uint64(COUNTERS - 1), keys >> np.uint64(COUNTERS.bit_length() - 1)
        found = np.sort((slot << np.uint64(_REST_BITS)) | (rest & np.uint64((1 << _REST_BITS) - 1)))
        cuts = np.searchsorted(found, np.arange(_BLOCKS + 1, dtype=np.uint64) << np.uint64(32)).tolist()
        found = found.astype(np.uint32)
        return pa.RecordBatch.from_pydict({"block": pa.array(range(_BLOCKS), pa.int32()), "found": pa.array([found[a:z].tobytes() for a, z in zip(cuts, cuts[1:])], pa.binary())})

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for piece in pieces(batches):
            waiting.append(shingles(words(*text_bytes(piece.column("text"))))[0])
            if sum(map(len, waiting)) > 1_000_000:
                yield blocks(np.concatenate(waiting))
                waiting = []
        if waiting:
            yield blocks(np.concatenate(waiting))

    def count(found: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in found["found"]]))
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        times = np.diff(starts, append=len(keys))
        often = times > SHORT
        bits = np.zeros(COUNTERS // _BLOCKS, np.uint8)
        np.maximum.at(bits, keys[starts[often]] >> np.uint32(_REST_BITS), np.minimum(np.ceil(np.log2(times[often] + 1)), 31).astype(np.uint8))
        return pa.table({"block": found["block"][:1], "found": pa.array([bits.tobytes()], pa.binary())})

    schema = "block int, found binary"
    frequencies = np.zeros((_BLOCKS, COUNTERS // _BLOCKS), np.uint8)
    for block, found in docs.select("text").mapInArrow(split, schema).groupBy("block").applyInArrow(count, schema).collect():
        frequencies[block] = np.frombuffer(found, np.uint8)
    return frequencies.reshape(-1)


def found_sets(texts: pa.Array, frequency: np.ndarray | None = None) -> list[np.ndarray]:
    """The shingle set of each text as sorted numbers: hashes, led by six bits for the shingle's ``frequency`` if given."""
    keys, firsts = shingles(words(*text_bytes(texts)))
    if frequency is not None:
        keys = (frequency[(keys & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(58)) | (keys >> np.uint64(6))
    return [np.unique(keys[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]


def set_name(keys: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe_sets(docs: DataFrame, frequency: Broadcast) -> DataFrame:
    """``doc_id, n_shingles, node, bins`` for each row: ``bins`` counts the set's shingles by their last eight bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = found_sets(piece.column("text"), frequency.value)
            bins = [np.minimum(np.bincount((x & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), FULL).astype(np.uint8).tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_name(x) for x in sets], pa.int64()), pa.array(bins, pa.binary())],
                ["doc_id", "n_shingles", "node", "bins"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, node bigint, bins binary")


def index_sets(docs: DataFrame, frequency: Broadcast, buckets: int) -> DataFrame:
    """``bucket, postings``: the index from shingle to sets, in parts.

    Every task posts a set once, however many of its documents have it.
    """

    def blocks(parts: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        """One row for each bucket with the posted (shingle, set, size, position)."""
        rows = np.zeros((sum(len(p) for p, _, _ in parts), 4), np.int64)
        at = 0
        for prefix, node, size in parts:
            rows[at : at + len(prefix)] = np.column_stack([prefix.view(np.int64), np.full(len(prefix), node), np.full(len(prefix), size), np.arange(len(prefix))])
            at += len(prefix)
        token = rows[:, 0].view(np.uint64)
        extra = np.maximum((token >> np.uint64(58)).astype(np.int64) - LIST_SPLIT, 0)
        share = (rows[:, 1] & ((1 << extra) - 1)).astype(np.uint64)
        bucket = (mixed(token + share) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows[order], bucket[order]
        cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(rows)]
        packed = [rows[a:b, :2].tobytes() + rows[a:b, 2:].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.array(packed, pa.binary())], ["bucket", "postings"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted: set[int] = set()
        waiting, size = [], 0
        for piece in pieces(batches):
            sets = found_sets(piece.column("text"), frequency.value)
            names = [set_name(keys) for keys in sets]
            for keys, name in zip(sets, names, strict=True):
                if len(keys) and name not in posted:
                    posted.add(name)
                    waiting.append((keys[: len(keys) + (-4 * len(keys) // 5) + 1], name, len(keys)))
                    size += len(waiting[-1][0])
            if size > 300_000:
                yield blocks(waiting)
                waiting, size = [], 0
        if waiting:
            yield blocks(waiting)

    return docs.select("text").mapInArrow(run, "bucket bigint, postings binary")


def match_lists(found: pa.Table, split: int) -> pa.Table:
    """Candidate pairs of the short lists in one bucket, and the members of its long lists.

    Lists of shingles that occur more than 2**``split`` times are dealt to several buckets.  They count as long
    however few sets are here, since only the later join by shingle sees all of them.
    Rows are ``a, b`` or ``token, a, size, place``: the size of set ``a`` and the shingle's position in it.  Lists are sorted by set size, and a set is paired with its successors.
    """
    raw = [x.as_py() for x in found["postings"]]
    pairs = np.concatenate([np.frombuffer(x, np.int64, len(x) // 24 * 2).reshape(-1, 2) for x in raw])
    sizes = np.concatenate([np.frombuffer(x, np.int32, offset=len(x) // 24 * 16).reshape(-1, 2) for x in raw])
    order = np.lexsort((pairs[:, 1], sizes[:, 0], pairs[:, 0]))
    (token, node), (size, place) = pairs[order].T, sizes[order].T.astype(np.int64)
    new = np.ones(len(token), bool)  # several tasks may have posted one set
    new[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])
    token, node, size, place = token[new], node[new], size[new], place[new]
    starts = np.flatnonzero(np.diff(token, prepend=~token[:1]))
    length = np.repeat(np.diff(starts, append=len(token)), np.diff(starts, append=len(token)))
    long = (length > SHORT) | (token.view(np.uint64) >> np.uint64(58) > split)
    some = (length > 1) & ~long
    members = token[long], node[long], size[long], place[long]
    token, node, size, place = token[some], node[some], size[some], place[some]
    kept = [np.zeros((0, 2), np.int64)]
    for step in range(1, SHORT):
        a, b = slice(None, -step), slice(step, None)
        left = np.minimum(size[a] - place[a], size[b] - place[b])  # shingles that may still be shared
        ok = (token[a] == token[b]) & (9 * left >= 4 * (size[a] + size[b]))
        kept.append(np.column_stack([np.minimum(node[a], node[b])[ok], np.maximum(node[a], node[b])[ok]]))
    kept = np.concatenate(kept)
    if len(kept):
        kept = kept[np.lexsort(kept.T)]
        kept = kept[np.append(True, (kept[1:] != kept[:-1]).any(axis=1))]
    return pa.table(
        {
            "token": pa.concat_arrays([pa.nulls(len(kept), pa.int64()), pa.array(members[0])]),
            "a": np.concatenate([kept[:, 0], members[1]]),
            "b": pa.concat_arrays([pa.array(kept[:, 1]), pa.nulls(len(members[0]), pa.int64())]),
            "size": pa.concat_arrays([pa.nulls(len(kept), pa.int64()), pa.array(members[2])]),
            "place": pa.concat_arrays([pa.nulls(len(kept), pa.int64()), pa.array(members[3])]),
        }
    )


def bound(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``a, b, least`` for each pair: a distance that theirs cannot be below.

    Sets share at most the smaller count of each bin.  This rules out most pairs without a look at their texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint8).reshape(-1, BINS) for x in ("bins_a", "bins_b"))
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            both = np.minimum(one, two).sum(axis=1, dtype=np.int64)
            full = (one == FULL).any(axis=1) | (two == FULL).any(axis=1)
            least = np.where(full, 0, 1 - both / np.maximum(sizes - both, 1))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(least)], ["a", "b", "least"])

    one, two = (nodes.select(F.col("node").alias(x), F.col("bins").alias(f"bins_{x}"), F.col("n_shingles").alias(f"size_{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "bins_a", "bins_b", "size_a", "size_b").mapInArrow(run, "a bigint, b bigint, least double")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, near, distance`` for distinct ``pairs`` of sets: whether they are linked, and their Jaccard distance.

    The sets are made anew from their ``texts``, which take less room on the way than their shingles.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            one, two = (found_sets(piece.column(name)) for name in ("text", "other"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two, strict=True)])
            either = np.array([len(x) + len(y) for x, y in zip(one, two, strict=True)]) - both
            yield pa.RecordBatch.from_arrays([piece.column("a"), piece.column("b"), pa.array(100 * both >= 80 * either), pa.array(1 - both / either)], ["a", "b", "near", "distance"])

    one, two = texts.select(F.col("node").alias("a"), "text"), texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "text", "other").mapInArrow(run, "a bigint, b bigint, near boolean, distance double")


def centres(members: DataFrame, texts: DataFrame, frequency: Broadcast) -> DataFrame:
    """``family, centre``: the shingles that most of some :data:`SAMPLED` members of each family have.

    Any set would do as the centre; the closer it is to all members, the fewer pairs are left to compare.
    """

    def centre(found: pa.Table) -> pa.Table:
        shingle, count = np.unique(np.concatenate(found_sets(found["text"], frequency.value)), return_counts=True)
        common = shingle[2 * count > found.num_rows].view(np.int64)
        return pa.table({"family": found["family"][:1], "centre": pa.array([common], pa.list_(pa.int64()))})

    order = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node"), "node"))
    some = members.where("component = family").withColumn("place", order).where(F.col("place") <= SAMPLED).select("family", "node")
    return some.join(texts, "node").select("family", "text").groupBy("family").applyInArrow(centre, "family bigint, centre array<bigint>")


def differences(members: DataFrame, texts: DataFrame, frequency: Broadcast) -> DataFrame:
    """``members`` (``family, node, component, size, earliest``) with ``both``, the number of shingles shared with the centre, and ``added``, the first of the others.

    ``apart`` counts those that only one of the two has.  A set linked with this one shares 0.8 of its shingles, and so
    all but a fifth of the set's size of those that the centre lacks.  If they share any of these, they share one among
    the first fifth, with the rarest first; the rest is left out of ``added``.  So are shingles before the set's ``earliest`` one with a
    long index list in the family: sets that share one have their rarest in a short list, of which all pairs are compared anyway.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            common = [np.sort(x.values.to_numpy().view(np.uint64)) for x in piece.column("centre")]
            sets = found_sets(piece.column("text"), frequency.value)
            added = [np.setdiff1d(x, y, assume_unique=True) for x, y in zip(sets, common, strict=True)]
            both = np.array([len(x) - len(new) for x, new in zip(sets, added, strict=True)])
            apart = np.array([len(y) + 2 * len(new) - len(x) for x, y, new in zip(sets, common, added, strict=True)])
            added = [new[: len(x) + (-4 * len(x) // 5) + 1] for x, new in zip(sets, added, strict=True)]
            earliest = piece.column("earliest").to_numpy().view(np.uint64)
            added = [new[new >= least].view(np.int64) for new, least in zip(added, earliest, strict=True)]
            columns = [piece.column(name) for name in ("family", "node", "component", "size")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(both), pa.array(apart), pa.array(added, pa.list_(pa.int64()))], ["family", "node", "component", "size", "both", "apart", "added"])

    found = members.join(texts, "node").join(centres(members, texts, frequency), "family")
    schema = "family bigint, node bigint, component bigint, size bigint, both bigint, apart bigint, added array<bigint>"
    return found.select("family", "node", "component", "size", "earliest", "text", "centre").mapInArrow(run, schema)


def unexplained(members: DataFrame, lists: DataFrame) -> DataFrame:
    """``a, b``: all pairs that may link a set outside its family's main component with another component.

    Let A be that set, c what it shares with the family's centre, and B linked with it: 9 |A and B| >= 4 (|A| + |B|).
    If A and B share no shingle that the centre lacks, they share at most c, so B has at most 9 c / 4 - |A| shingles;
    that is less than the centre has, unless A is near it.  So B is found by a shingle that the centre lacks, or it is
    one of the few small sets in a list with A.  Pairs that share a rare shingle were compared before.
    """
    far = members.where("component != family").select(
        "family", *(F.col(x).alias(f"far_{x}") for x in ("node", "component", "added")), (9 * F.col("both") / 4 - F.col("size")).alias("largest")
    )
    new = members.select("family", "node", "component", F.explode("added").alias("shingle"))
    by_shingle = far.select("*", F.explode("far_added").alias("shingle")).join(new, ["family", "shingle"]).where("component != far_component")
    places = lists.select("token", F.col("main").alias("family"), "node", "size", "place")
    far_places = places.select("token", "family", *(F.col(x).alias(f"far_{x}") for x in ("node", "size", "place"))).join(far.drop("far_added"), ["family", "far_node"])
    # linked sets meet in the list of the rarest shingle they share, with enough shingles left behind it in both
    left = F.least(F.col("size") - F.col("place"), F.col("far_size") - F.col("far_place"))
    small = places.join(members.select("family", "node", "component"), ["family", "node"]).drop("family")
    by_size = far_places.join(small, "token").where((F.col("size") <= F.col("largest")) & (F.col("component") != F.col("far_component")) & (9 * left >= 4 * (F.col("size") + F.col("far_size"))))
    pair = [F.least("node", "far_node").alias("a"), F.greatest("node", "far_node").alias("b")]
    return by_shingle.select(*pair).union(by_size.select(*pair)).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row: near copies have the same ``component_id``.

    Texts are sets of five-word shingles without regard to the case of A-Z; a shorter text is one shingle.  Two are
    linked if 100 times the shared shingles are at least 80 times those of either.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Texts without words, null ones included, are linked with nothing.  Rows that share
    a ``doc_id`` are versions of one document and keep their own sets.
    """
    spark = docs.sparkSession
    frequency = spark.sparkContext.broadcast(shingle_frequencies(docs))
    rows = saved(describe_sets(docs, frequency), "shingle_sets")
    first = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.min("bins").alias("bins"))
    first = saved(first, "distinct_sets")
    postings = first.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0] // 5
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), postings // POSTINGS_PER_TASK)
    split = LIST_SPLIT

    def match(found: pa.Table) -> pa.Table:
        return match_lists(found, split)

    matched = saved(index_sets(docs, frequency, buckets).groupBy("bucket").applyInArrow(match, "token bigint, a bigint, b bigint, size bigint, place bigint"), "shingle_matches")
    members = matched.where("token is not null").select("token", F.col("a").alias("node"), "size", "place")
    pivots = members.groupBy("token").agg(F.min("node").alias("pivot"))
    starred = members.join(pivots, "token").where("node != pivot")
    pairs = matched.where("token is null").select("a", "b").union(starred.select(F.col("pivot").alias("a"), F.col("node").alias("b"))).distinct()
    bounded = saved(bound(pairs, first), "near_pairs")
    pairs = bounded.where(F.col("least") <= FARTHEST).select("a", "b")

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            names = [set_name(x) for x in found_sets(piece.column("text"), frequency.value)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), piece.column("text")], ["node", "text"])

    def texts_of(pairs: DataFrame) -> DataFrame:
        """``node, text`` of the sets in ``pairs``."""
        wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node").join(first, "node").select(F.col("first_id").alias("doc_id")).distinct()
        found = docs.select("doc_id", "text").join(wanted, "doc_id").select("text").mapInArrow(name, "node bigint, text string")
        return saved(found.groupBy("node").agg(F.min("text").alias("text")), "near_texts")

    texts = texts_of(pairs)
    compared = saved(compare(pairs, texts), "near_compared")
    links = compared.where("near").select("a", "b")
    known = components(links)

    # members of long lists that their pivot does not link may still be linked with one another
    star = starred.join(bounded.select(F.col("a").alias("pivot"), F.col("b").alias("node"), "least"), ["pivot", "node"])
    star = star.join(compared.select(F.col("a").alias("pivot"), F.col("b").alias("node"), "near", "distance"), ["pivot", "node"], "left")
    star = saved(
        star.select(
            "token", "node", "size", "place", F.coalesce("distance", "least").alias("least"), F.coalesce("distance", F.lit(1)).alias("most")
        ),
        "near_lists",
    )

    def with_components() -> DataFrame:
        """The lists with each member's component, and the ``main`` one of the list, which has most members."""
        named = star.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
        sizes = named.groupBy("token", "component").agg(F.count("*").alias("members"))
        return named.join(sizes.groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("main")), "token")

    # edits add up, so the set closest to a pivot lies near the centre of its family and is linked with most of it
    named = with_components()
    centre = named.groupBy("token").agg(F.min_by(F.struct("node", "component"), F.struct("least", "node")).alias("centre"))
    tried = named.join(centre, "token").where("component != centre.component")
    tried = tried.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()
    tried = saved(bound(tried, first).where(F.col("least") <= FARTHEST).select("a", "b"), "near_tried")
    links = saved(links.union(compare(tried, texts_of(tried)).where("near").select("a", "b")), "near_links")
    known = components(links)
    star = saved(with_components(), "near_lists")
    families = star.where("component != main").select("main").distinct()
    families = star.join(families, "main", "left_semi").withColumnRenamed("main", "family")
    members = saved(families.groupBy("family", "node", "component", "size").agg(F.min("token").alias("earliest")), "near_families")
    rest = links.limit(0)
    if not members.isEmpty():
        texts = texts_of(members.select(F.col("node").alias("a"), F.col("node").alias("b")))
        members = saved(differences(members, texts, frequency), "near_differences")
        closest = members.where("component = family").groupBy("family").agg(F.min_by("node", F.struct("apart", "node")).alias("b"))
        tried = members.where("component != family").join(closest, "family").select(F.col("node").alias("a"), "b").distinct()
        tried = saved(bound(tried, first).where(F.col("least") <= FARTHEST).select("a", "b"), "near_tried")
        links = saved(links.union(compare(tried, texts).where("near").select("a", "b")), "near_links")
        known = components(links)
        whole = known.select(F.col("node").alias("family"), F.col("component").alias("whole"))  # what the main component is called now
        members = members.drop("component").join(known, "node", "left").join(whole, "family", "left")
        component = F.when(F.col("component") == F.coalesce("whole", "family"), F.col("family")).otherwise(F.coalesce("component", "node"))
        rest = unexplained(saved(members.withColumn("component", component).drop("whole"), "near_differences"), star)
    rest = saved(bound(rest, first).where(F.col("least") <= FARTHEST).select("a", "b"), "near_rest")
    more = links.limit(0)
    if not rest.isEmpty():
        more = saved(compare(rest, texts_of(rest)).where("near").select("a", "b"), "near_links")
    if not more.isEmpty():
        known = components(links.union(more))

    named = known.join(first, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(known, "node", "left").join(named, "component", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    prepare_session(spark)
    return near_copies(read_table(spark, tables_dir, "documents"))
