"""Groups of texts whose word shingles overlap, by an exact Jaccard join.

Two texts link when their sets of shingles have a Jaccard similarity of at
least a given share.  The join finds every link without comparing all pairs:

1. Texts with equal sets form one class, which one of them stands for.
2. Partition-and-enumerate signatures.  Linked sets of similar size differ in at
   most K shingles.  The domain of shingle hashes is cut into groups of parts, so
   that some group of two linked sets has at most `spare` differing parts; the
   hash of every subset of the other parts is a signature, and linked sets share
   one.  Sets meet in bands of sizes, each with the K of its sizes.
3. Of the sets that share a signature, each is compared with the most central
   one only.  Sets that both link to the centre are in one group.  Where a set
   doesn't, any further link of it goes to a set that differs from the centre in
   some of the same shingles; the rarest of those differences are the next
   signatures, unless all sets that share one are in one group by then.  Where
   only a few sets share one they are compared with each other, else with a new
   centre, until none is left.  So no link between groups is missed and large
   groups of near copies never expand into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from batchgate.llm.spans import BLANK, blocks, hash_spans, mix, sequence_hashes, text_bytes, word_spans
from batchgate.llm.tables import components, discard, map_batches, saved, with_row_ids

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, spread array<byte>, signatures array<long>"
#: Signatures are dealt out in so many slices, one after another: only one of them is on disk a second time.
SLICES = 4
#: Ranges of hashes in which the shingles of a set are counted.
RANGES = 64
#: Parts in a group, and how many of them may differ: each group gives a signature for every pair of its three parts.
PARTS, SPARE = 3, 1
_SALT = np.uint64(0xA0761D6478BD642F)
#: Sets that share a key of differences are compared with each other up to this number, else with a centre again.
FEW = 64
#: Differences from a centre are told apart by how many sets have them, beyond this number.
FREQUENT = 16


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; too few words make one shingle."""
    data, at = text_bytes(batch.column("text"))
    spans = word_spans(data, at, ~BLANK)
    hashes = hash_spans(data, spans)
    shingles = sequence_hashes(hashes, words)
    for first, last in zip(spans.first[:-1], spans.first[1:]):
        if last - first >= words:
            yield np.unique(shingles[first:last - words + 1])
        else:
            yield sequence_hashes(hashes[first:last], last - first) if last > first else hashes[:0]


class Signatures:
    """Signatures of a set of hashes, for sets that link at a similarity of `least`."""

    def __init__(self, least: Fraction, parts: int = PARTS, spare: int = SPARE):
        self.least, self.parts, self.spare = least, parts, spare
        self.edges = [1]
        self.cut: dict[int, tuple[int, int, int]] = {}

    def most_apart(self, size: int) -> int:
        """Hashes that a set of this size and any linked, no smaller one differ in at most."""
        return int(size * (1 - self.least) / self.least)

    def band(self, size: int) -> int:
        """Linked sets are in the same band of sizes or in neighbouring ones."""
        while self.edges[-1] <= size:
            self.edges.append(int(self.edges[-1] / self.least) + 1)
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def groups(self, band: int) -> tuple[int, int, int]:
        """Groups of parts for a band, how many of them may have a weak subset, and how few hashes make it weak.

        Very many sets share a subset of one hash or none.  With that many groups more
        than needed, linked sets also share a subset that isn't weak.
        """
        if band not in self.cut:
            least = self.most_apart(self.edges[band + 1] - 1) // (self.spare + 1) + 1
            self.cut[band] = least, 0, 0
            for few, more in product((2, 1), range(1, least + 1)):
                mean = self.edges[band] * (self.parts - self.spare) / self.parts / (least + more)
                weak = (least + more) * math.comb(self.parts, self.spare) * math.exp(-mean) * (1 + mean * (few - 1))
                if more >= weak + 2 * math.sqrt(weak):
                    self.cut[band] = least + more, more, few
                    break
        return self.cut[band]

    def of(self, found: np.ndarray) -> np.ndarray:
        if not len(found):
            return found
        band = self.band(len(found))
        sums = np.concatenate([found[:0], [np.uint64(0)], np.cumsum(mix(found ^ _SALT))])
        high = found >> np.uint64(32)
        out = []
        for b in (band, band - 1) if band else (band,):
            groups, spared, few = self.groups(b)
            n = groups * self.parts
            cuts = np.searchsorted((high * np.uint64(n)) >> np.uint64(32), np.arange(n + 1, dtype=np.uint64))
            held = np.diff(cuts).reshape(groups, self.parts)
            part = mix(np.diff(sums[cuts]) + np.arange(n, dtype=np.uint64) * _SALT).reshape(groups, self.parts)
            subsets = list(map(list, combinations(range(self.parts), self.parts - self.spare)))
            filled = np.stack([held[:, chosen].sum(axis=1) >= few for chosen in subsets])
            if (~filled.all(axis=0)).sum() > spared:
                filled[:] = True
            for k, chosen in enumerate(subsets):
                out.append(mix(part[:, chosen].sum(axis=1, dtype=np.uint64) + np.uint64(b * 64 + k))[filled[k]])
        return np.concatenate(out)


def spread(found: np.ndarray) -> np.ndarray:
    """How many hashes fall in each range, 127 at most.

    Two sets differ in at least as many hashes as these counts do in sum.
    """
    return np.minimum(np.bincount((found >> np.uint64(58)).astype(int), minlength=RANGES), 127).astype(np.int8)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _profiles(docs: DataFrame, words: int, least: Fraction) -> DataFrame:
    def profile(batches):
        make = Signatures(least)
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = list(shingle_sets(part, words))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array([mix(s ^ salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
                      for salt in (np.uint64(0), ~_SALT)),
                    pa.array([spread(s) for s in sets], pa.list_(pa.int8())),
                    _lists([make.of(s) for s in sets])], ["doc_id", "n_shingles", "set_a", "set_b", "spread", "signatures"])

    return map_batches(docs, profile, PROFILE)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(list(shingle_sets(part, words)))], ["node", "shingles"])

    return map_batches(docs, sets, "node long, shingles array<long>")


def _possible(pairs: DataFrame, profiles: DataFrame, least: Fraction) -> DataFrame:
    """Leave out pairs that can't link by their spreads, if the set shares signatures with its centre only."""
    known = profiles.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "spread").dropDuplicates(["node"])
    centres = known.select(F.col("node").alias("centre"), F.col("size").alias("centre_size"), F.col("spread").alias("centre_spread"))
    apart = F.aggregate(F.zip_with("spread", "centre_spread", lambda a, b: F.abs(a.cast("int") - b.cast("int"))),
                        F.lit(0), lambda total, x: total + x)
    most = float((1 - least) / (1 + least)) + 1e-9
    return (pairs.join(known, "node").join(centres, "centre")
            .where(F.col("others") | (apart <= most * (F.col("size") + F.col("centre_size")))).select(*pairs.columns))


def _compare(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Whether each set links to its centre, and the hashes in which they differ.

    A set that shares signatures with its centre only (not `others`) needs no differences.
    """
    lowest = (1 - least) / (1 + least)

    def compare(batches):
        for batch in batches:
            linked, differences, sizes = [], [], []
            columns = [batch.column(c) for c in ("shingles", "centre_shingles")]
            (sets, s), (centres, c) = ((x.values.to_numpy().view(np.uint64), x.offsets.to_numpy()) for x in columns)
            for i, others in enumerate(batch.column("others").to_pylist()):
                a, b = sets[s[i]:s[i + 1]], centres[c[i]:c[i + 1]]
                apart = np.setxor1d(a, b, assume_unique=True)
                linked.append(len(apart) <= lowest * (len(a) + len(b)))
                differences.append(apart if others else apart[:0])
                sizes.append((len(a), len(b)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("centre", "node", "rank")), pa.array(linked, pa.bool_()), _lists(differences),
                 *(pa.array(x, pa.int64()) for x in (zip(*sizes) if sizes else ([], [])))],
                ["centre", "node", "rank", "linked", "differences", "size", "centre_size"])

    centres = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles"))
    return map_batches(pairs.join(sets, "node").join(centres, "centre"), compare,
                       "centre long, node long, rank long, linked boolean, differences array<long>, size long, centre_size long")


def _difference_keys(compared: DataFrame, least: Fraction) -> DataFrame:
    """Keys to find what else a set may link to than its centre.

    Let D be the hashes in which a set differs from the centre.  A set that doesn't
    link to the centre links to another one only if their D overlap: in over half of
    the other's D, and in all but K hashes of its own.  So they share a key if each
    gives as many hashes of D, in one order, as the required overlap leaves over:
    `keys` where half must overlap, `reach` to meet the keys of those that do link.
    The order starts with the hashes that fewest sets have in their D.
    """
    lowest = (1 - least) / (1 + least)
    compared = compared.where(F.size("differences") > 0)
    frequent = (compared.select("centre", F.explode("differences").alias("hash"))
                .groupBy("centre", "hash").count().where(F.col("count") > FREQUENT)
                .groupBy("centre").agg(F.collect_list("hash").alias("hashes"), F.collect_list("count").alias("counts")))

    def choose(batches):
        make = Signatures(least)
        for batch in batches:
            keys, reach, sizes = [], [], []
            columns = [batch.column(c) for c in ("differences", "hashes", "counts")]
            (found, f), (hashes, h), (counts, _) = ((x.values.to_numpy(), x.offsets.to_numpy()) for x in columns)
            last = None
            for i, (centre, near, size, centre_size) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("centre", "linked", "size", "centre_size")))):
                if centre != last:
                    last, own = centre, hashes[h[i]:h[i + 1]]
                    order = np.argsort(own)
                    own, often = own[order], counts[h[i]:h[i + 1]][order]
                apart = found[f[i]:f[i + 1]]
                seen = np.zeros(len(apart), np.int64)
                if len(own):
                    at = np.minimum(np.searchsorted(own, apart), len(own) - 1)
                    seen = np.where(own[at] == apart, often[at], 0)
                apart = apart[np.lexsort((apart, seen))].view(np.uint64)
                overlap = (len(apart) + 2 - math.ceil(max(0, size - centre_size) * lowest)) // 2
                wide = min(len(apart), make.most_apart(size) + 1)
                salt = mix(np.array([centre]).view(np.uint64))
                keys.append(mix(apart[:min(wide, len(apart) - max(1, overlap) + 1)] + (salt if near else ~salt)))
                reach.append(mix(apart[:0 if near else wide] + salt))
                sizes.append(len(apart))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("centre", "node", "rank", "home", "size")), pa.array(sizes, pa.int64()),
                 _lists(keys), _lists(reach)], ["centre", "node", "rank", "home", "size", "apart", "keys", "reach"])

    none = F.array().cast("array<long>")
    return map_batches(compared.join(frequent, "centre", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("hashes", "counts")}), choose,
        "centre long, node long, rank long, home long, size long, apart long, keys array<long>, reach array<long>")


def _few_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    """Pairs of sets that share keys and can link, judged by how far both are from their centre.

    Of what two sets both have apart from the centre, all but `more` hashes gave keys.
    """
    share = float((1 - least) / (1 + least)) + 1e-9
    pairs = (members.alias("a").join(members.alias("b"), "key")
             .where("a.node < b.node and a.home <> b.home and not (a.outside and b.outside)")
             .where(F.abs(F.col("a.apart") - F.col("b.apart")) <= share * (F.col("a.size") + F.col("b.size")))
             .groupBy("a.centre", F.col("a.node").alias("one"), "b.node", "a.outside", "b.outside")
             .agg(F.count("*").alias("common"), *(F.first(c).alias(n) for c, n in (
                 ("b.rank", "rank"),
                 (F.col("a.apart") + F.col("b.apart"), "apart"), (F.col("a.size") + F.col("b.size"), "size"),
                 (F.greatest("a.more", "b.more"), "more")))))
    return (pairs.where(F.col("apart") - 2 * (F.col("common") + F.col("more")) <= share * F.col("size"))
            .select(F.col("one").alias("centre"), "node", "rank", F.lit(False).alias("others"))
            .dropDuplicates(["centre", "node"]))


def _joined(links: DataFrame | None, compared: DataFrame) -> DataFrame:
    found = compared.where("linked").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    return found if links is None else links.unionByName(found)


def similar_texts(docs: DataFrame, words: int = 5, least: Fraction = Fraction(8, 10)) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles and the smallest doc_id that links reach.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a shingle is
    `words` of them in a row.  A text of fewer words is one shingle; one without
    words (empty, null) links with nothing.  Rows that share a doc_id each count as
    a document and return a row; rows without doc_id are left out.
    """
    own, names = with_row_ids(docs.select("doc_id", "text").where("doc_id is not null"))
    found = _groups(own.select(F.col("_row").alias("doc_id"), "text"), words, least, names is not None)
    if names is None:
        return found
    named = saved(found.join(names, F.col("doc_id") == F.col("_row"), "left"), "groups")
    smallest = named.groupBy("component_id").agg(F.min("_doc_id").alias("smallest")).where("smallest is not null")
    return named.join(smallest, "component_id", "left").select(
        F.coalesce("_doc_id", "doc_id").alias("doc_id"), "n_shingles", F.least("component_id", "smallest").alias("component_id"))


def _shared_signatures(signed: DataFrame, classes: DataFrame, repeated: bool) -> list[DataFrame]:
    """Signatures (key) that several classes have, with the class (node) and how many have it (size), in slices."""
    slices = []
    for i in range(SLICES):
        chosen = F.filter("signatures", lambda key: F.pmod(key, F.lit(SLICES)) == i)
        own = signed.select(F.col("doc_id").alias("node"), chosen.alias("signatures")).join(classes, "node", "left_semi")
        own = own.dropDuplicates(["node"]) if repeated else own
        slices.append(saved(own.select("node", F.explode("signatures").alias("key"))
                            .withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1"), "signatures"))
    return slices


def _groups(docs: DataFrame, words: int, least: Fraction, repeated: bool) -> DataFrame:
    """`similar_texts` of rows whose doc_id tells their text; rows may be `repeated`."""
    # The signatures are the bulk, and go once those that are shared are known.
    signed = saved(_profiles(docs, words, least), "signatures")
    profiles = saved(signed.drop("signatures"), "profiles")
    classes = saved(profiles.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
                    .agg(F.min("doc_id").alias("node")).select("node"), "classes")
    same = Window.partitionBy("key")
    slices = _shared_signatures(signed, classes, repeated)
    shared = reduce(DataFrame.unionByName, slices)
    discard(signed)
    # The set whose signatures most others have is compared first: links to it settle most of a group.
    ranks = shared.groupBy("node").agg(F.sum("size").alias("rank"))
    members = saved(shared.join(ranks, "node").select("key", "node", "rank"), "members")
    for part in slices:
        discard(part)
    sets = links = None
    while not members.isEmpty():
        centres = members.groupBy("key").agg(F.max(F.struct("rank", "node")).alias("top"), F.count("*").alias("n"))
        pairs = (members.join(centres, "key").where("node <> top.node")
                 .groupBy(F.col("top.node").alias("centre"), "node")
                 .agg(F.first("rank").alias("rank"), (F.max("n") > 2).alias("others")))
        pairs = saved(_possible(pairs, profiles, least), "pairs")
        discard(members)
        if sets is None:
            needed = pairs.select(F.explode(F.array("centre", "node")).alias("doc_id")).distinct()
            sets = saved(_sets(docs.join(needed, "doc_id", "left_semi"), words).dropDuplicates(["node"]), "sets")
        compared = saved(_compare(pairs, sets, least), "compared")
        links = _joined(links, compared)
        homes = components(links)
        links = homes.select(F.col("id").alias("a"), F.col("component").alias("b"))
        chosen = saved(_difference_keys(compared.join(homes.select(F.col("id").alias("node"), F.col("component").alias("home")),
                                                      "node", "left").withColumn("home", F.coalesce("home", "node")), least), "keys")
        discard(compared)
        keys = [chosen.select("centre", "node", "rank", "home", "size", "apart", F.lit(outside).alias("outside"),
                              (F.col("apart") - F.size(kind)).alias("more"), F.explode(kind).alias("key"))
                for kind, outside in (("keys", False), ("reach", True))]
        # Sets with one home are in one group already; those outside need only meet the others.
        left = saved(keys[0].unionByName(keys[1])
                     .withColumn("open", (F.min("home").over(same) < F.max("home").over(same))
                                 & ~F.min("outside").over(same))
                     .withColumn("sharing", F.count("*").over(same)).where("open").drop("open"), "members")
        discard(chosen)
        links = _joined(links, saved(_compare(_few_pairs(left.where(F.col("sharing") <= FEW), least), sets, least), "compared"))
        members = saved(left.where(F.col("sharing") > FEW).select("key", "node", "rank"), "members")
        discard(left)
    stands = profiles.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("node"))
    whole = profiles.join(stands, ["n_shingles", "set_a", "set_b"], "left")
    if links is None:
        reached = whole.withColumn("component", F.lit(None).cast(T.LongType()))
    else:
        reached = whole.join(components(links).withColumnRenamed("id", "node"), "node", "left")
    return reached.select("doc_id", "n_shingles",
                          F.coalesce("component", "node", "doc_id").alias("component_id"))
