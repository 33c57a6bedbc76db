"""Near-duplicate documents: a MinHash LSH forest joins most of them, an exact search on rare shingles the rest.

A document's set holds its distinct runs of consecutive words. Documents with
equal sets are merged first, so any number of exact copies costs one entry. Each
remaining set gets a signature of minimum hash values, and the forest keeps
several orders of it: tree t sorts the signatures from their t-th block on,
round to the start. Documents with a long common prefix stand next to each other
in some order, and such neighbours become candidates. Sorting by the whole
signature goes as deep as each region needs: in a sparse region, neighbours
share little more than a block, in a crowded one they share a long prefix.

The forest joins most members of large groups in two cheap passes, but in a
crowded region a partner can stand far away in every order. So a last search
compares all documents that are still apart and share a rare shingle. Shingles
have one common order, the rare ones first. Two similar documents differ in so few
shingles that the first one they share is near the start of both, so looking
at those starts finds every pair. What many documents have in common, such as a
template, comes last and makes no candidates. Candidates are confirmed on whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components, free_shuffles
from tallyspark.llm.expressions import unused
from tallyspark.llm.words import compress_texts, decompress_texts, groups, mix, read_words

BLOCK = 4
DEPTH = 16
#: Orders and neighbours looked at in each pass of the forest.
PASSES = ((4, 1), (8, 2))
TREES = max(trees for trees, _ in PASSES)
#: Values of the 16 in a tree's order, the shared block included, that neighbours must have in common to be compared.
AGREEING = BLOCK + 8
CHUNK = 1000
#: Shingles of the sets that a chunk of candidates holds, and texts that it unpacks at a time.
CHUNK_SHINGLES = 1 << 19
TEXTS_AT_ONCE = 64
#: One document in so many is read to learn which shingles are common, and so many of these are told apart.
SAMPLED = 16
COMMON = 1 << 19
#: Bits in the digest of a document's set.
BITS = 512
PAIRS_AT_ONCE = 1 << 17


def _distinct_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of the texts, ordered by text, and where each text's begin."""
    prints, owners = read_words(texts, lower=True).grams(words)
    order = np.lexsort((prints, owners))
    prints, owners = prints[order], owners[order]
    new = np.ones(len(prints), dtype=bool)
    new[1:] = (prints[1:] != prints[:-1]) | (owners[1:] != owners[:-1])
    return prints[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample have, sorted, and their ranks from 1, the most common last.

    They only set the order in which shingles are looked at: a better sample makes
    the search faster, and any sample gives the same pairs.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in groups(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(_distinct_sets(texts, words)[0].view(np.int64))], names=["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text").mapInArrow(read, "shingle long")
    found = sample.groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], len(shingles) - order


def _rarest(prints: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray], similar: int) -> pa.Array:
    """The start of each set in the common order, long enough to hold the first shingle shared with any similar set."""
    sizes = np.diff(bounds)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    ranks = np.zeros(len(prints), dtype=np.int64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], prints), len(common[0]) - 1)
        ranks = np.where(common[0][at] == prints, common[1][at], 0)
    rare, known = np.flatnonzero(ranks == 0), np.flatnonzero(ranks)
    order = np.concatenate([rare, known[np.lexsort((ranks[known], owners[known]))]])
    order = order[np.argsort(owners[order], kind="stable")]
    lengths = np.where(sizes > 0, sizes - -(-similar * sizes // 100) + 1, 0)
    kept = order[np.arange(len(prints)) - bounds[owners] < lengths[owners]]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(prints[kept].view(np.int64)))


def _digests(prints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, whether the number of its shingles in each of BITS classes is odd. Sets differ in at least as many shingles as their digests in bits."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(rows * BITS + (prints >> np.uint64(20)).astype(np.int64) % BITS, minlength=(len(bounds) - 1) * BITS)
    return np.packbits((counts & 1).astype(np.uint8).reshape(-1, BITS), axis=1)


def _signatures(words: int, trees: int, similar: int, common: tuple[np.ndarray, np.ndarray]):
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, trees * BLOCK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch.column("text")):
                prints, bounds = _distinct_sets(texts, words)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                rows = np.zeros((len(texts), len(factors)), dtype=np.uint16)
                keys = np.zeros((len(texts), 2), dtype=np.uint64)
                if len(full):
                    first = bounds[:-1][full]
                    for k, factor in enumerate(factors):
                        rows[full, k] = np.minimum.reduceat((prints * factor) >> np.uint64(32), first).astype(np.uint16)
                    for k, other in enumerate((mix(prints), mix(prints ^ np.uint64(0x5851F42D4C957F2D)))):
                        keys[full, k] = np.add.reduceat(other, first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(at, len(texts)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array([x.tobytes() for x in keys], pa.binary()),
                    "signature": pa.array([x.tobytes() for x in rows], pa.binary()),
                    "digest": pa.array([x.tobytes() for x in _digests(prints, bounds)], pa.binary()),
                    "rarest": _rarest(prints, bounds, common, similar),
                })

    return sketch


def _orders(trees: int):
    """One row per tree and document: the tree's number and the signature in its order, as sortable bytes."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16).reshape(len(batch), -1) if len(batch) else []
            for tree in range(trees if len(batch) else 0):
                order = np.empty((len(rows), DEPTH + 1), dtype=">u2")
                order[:, 0], order[:, 1:] = tree, np.roll(rows, -tree * BLOCK, axis=1)[:, :DEPTH]
                yield pa.RecordBatch.from_pydict({"place": pa.array([x.tobytes() for x in order], pa.binary()), "doc_id": batch.column("doc_id"), "component": batch.column("component")})

    return spread


def _neighbours(nearest: int, ends: bool):
    """Pairs (a, b) of documents of different components, close together in sorted rows that share a first block.

    Each row is paired with up to ``nearest`` rows before it and with the last
    one before it that has another component. With ``ends``, the rows at both
    ends of the partition are returned too, to be compared across partitions.
    """

    def out(a, b, places=None, components=None) -> pa.RecordBatch:
        empty = [None] * len(a)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in ((a, pa.int64()), (b, pa.int64()), (places or empty, pa.binary()), (components or empty, pa.int64()))], names=["a", "b", "place", "component"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 * (DEPTH + 1)
        rows, ids, groups_ = np.zeros((0, width), dtype=np.uint8), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        opened = False
        for batch in batches:
            if not len(batch):
                continue
            old = len(ids)
            rows = np.concatenate([rows, np.frombuffer(b"".join(batch.column("place").to_pylist()), dtype=np.uint8).reshape(-1, width)])
            ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
            groups_ = np.concatenate([groups_, batch.column("component").to_numpy()])
            at, values = np.arange(len(ids)), rows.view(np.uint16)
            region = np.cumsum(np.concatenate([[0], (rows[1:, : 2 * BLOCK + 2] != rows[:-1, : 2 * BLOCK + 2]).any(axis=1)]))
            turn = np.concatenate([[True], groups_[1:] != groups_[:-1]])
            other = np.maximum.accumulate(np.where(turn, at, 0)) - 1
            found = []
            for before in [*(at - k for k in range(1, nearest + 1)), other]:
                ok = (at >= old) & (before >= 0)
                ok[ok] = (region[at[ok]] == region[before[ok]]) & (groups_[at[ok]] != groups_[before[ok]])
                ok[ok] = (values[at[ok]] == values[before[ok]]).sum(axis=1) >= AGREEING + 1
                found.append(np.stack([ids[at[ok]], ids[before[ok]]]))
            pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            yield out(pairs[0], pairs[1])
            if ends and not opened:
                opened = True
                yield out(ids[:nearest], [None] * len(ids[:nearest]), [x.tobytes() for x in rows[:nearest]], list(groups_[:nearest]))
            last = max(0, len(ids) - nearest)
            stay = np.concatenate([[other[-1]] if 0 <= other[-1] < last else [], at[last:]]).astype(np.int64)
            rows, ids, groups_ = rows[stay], ids[stay], groups_[stay]
        if ends and opened:
            yield out(ids, [None] * len(ids), [x.tobytes() for x in rows], list(groups_))

    return find


def _candidates(signatures: DataFrame, trees: int, nearest: int) -> DataFrame:
    """Distinct pairs of neighbours in any of the first ``trees`` orders of signatures (doc_id, signature, component)."""
    columns = "a long, b long, place binary, component long"
    orders = signatures.select("doc_id", "signature", "component").mapInArrow(_orders(trees), "place binary, doc_id long, component long")
    found = orders.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id").mapInArrow(_neighbours(nearest, ends=True), columns).checkpoint()
    ends = found.where("b IS NULL").select("place", F.col("a").alias("doc_id"), "component").distinct()
    across = ends.coalesce(1).sortWithinPartitions("place", "doc_id").mapInArrow(_neighbours(nearest, ends=False), columns)
    return found.where("b IS NOT NULL").unionByName(across).select("a", "b").distinct()


def _similar_enough(similar: int):
    """Pairs (a, b) of documents of different components that share a shingle and whose sizes and digests allow a link.

    Rows come sorted by shingle and part, the part's own rows before its visitors.
    Each row is paired with the own rows before it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("shingle", "part", "visitor", "doc_id", "component", "n_shingles", "early")
        held = None
        for batch in batches:
            if not len(batch):
                continue
            new = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
            new.append(np.frombuffer(b"".join(batch.column("digest").to_pylist()), dtype=np.uint64).reshape(len(batch), -1))
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            shingle, part, visitor, ids, component, sizes, early, digests = rows
            old, at = len(ids) - len(batch), np.arange(len(ids))
            starts = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (part[1:] != part[:-1])])
            first = np.maximum.accumulate(np.where(starts, at, 0))
            own = np.concatenate([[0], np.cumsum(~visitor)])
            counts = np.where(at >= old, own[at] - own[first], 0)
            ends = np.cumsum(counts)
            done = 0
            while done < len(ids):
                to = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS_AT_ONCE, side="right")))
                n = counts[done:to]
                b = np.repeat(at[done:to], n)
                a = first[b] + np.arange(len(b)) - np.repeat(np.cumsum(n) - n, n)
                small = np.where(sizes[a] < sizes[b], a, b)
                total, least = sizes[a] + sizes[b], sizes[small]
                ok = (component[a] != component[b]) & (early[small] | (sizes[a] == sizes[b])) & (100 * least >= similar * (total - least))
                a, b, total = a[ok], b[ok], total[ok]
                apart = np.bitwise_count(digests[a] ^ digests[b]).sum(axis=1, dtype=np.int64)
                ok = apart <= total - 2 * -(-similar * total // (100 + similar))
                pairs = np.unique(np.sort(np.stack([ids[a[ok]], ids[b[ok]]]), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in pairs], names=["a", "b"])
                done = to
            stay = np.flatnonzero((at >= first[-1]) & ~visitor)
            held = [x[stay] for x in rows]

    return find


def _apart(cards: DataFrame, similar: int) -> DataFrame:
    """Every pair of similar documents of different components, and few others.

    cards has doc_id, component, n_shingles, digest and rarest. Shingles that only
    one component has are left out first. The documents of a very common shingle
    are dealt to parts; those outside its largest component visit all parts.
    """
    n = F.col("n_shingles")
    early = F.col("at") <= n - F.ceil(2 * similar * n / (100 + similar))
    starts = cards.select("doc_id", "component", "n_shingles", F.posexplode("rarest").alias("at", "shingle")).select("doc_id", "component", "shingle", early.alias("early"))
    shared = starts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("early").alias("reached")).where("low < high AND reached").select("shingle")
    rows = starts.join(shared, "shingle").checkpoint()
    # Now, and again once the pairs are found: Spark keeps a finished query's shuffles until its listeners have seen its end.
    free_shuffles(cards.sparkSession)
    sizes = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", "count").alias("main"), F.ceil(F.sum("count") / CHUNK).cast("int").alias("parts"))
    own = F.pmod(F.hash("doc_id"), "parts")
    parts = F.when(F.col("component") == F.col("main"), F.array(own)).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = rows.join(sizes, "shingle").join(cards.select("doc_id", "n_shingles", "digest"), "doc_id").withColumn("own", own).withColumn("part", F.explode(parts)).withColumn("visitor", F.col("part") != F.col("own"))
    dealt = dealt.select("shingle", "part", "visitor", "doc_id", "component", "n_shingles", "early", "digest")
    return dealt.repartition("shingle", "part").sortWithinPartitions("shingle", "part", "visitor").mapInArrow(_similar_enough(similar), "a long, b long").distinct()


def _confirm(words: int, similar: int):
    """Links whose full sets are similar enough; pairs that found links of the chunk already join are skipped.

    Rows come sorted by chunk. In each, texts without others come first, and
    their sets are held. Every later text is compared with those of its others
    and let go, so that memory follows the first kind, which is bounded.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, sets, leader = None, {}, {}

        def top(i: int) -> int:
            while leader.setdefault(i, i) != i:
                leader[i] = leader[leader[i]]
                i = leader[i]
            return i

        for batch in batches:
            found = []
            chunks, ids, others = (batch.column(c).to_pylist() for c in ("chunk", "doc_id", "others"))
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                for at, part in groups(decompress_texts(batch.column("text").slice(first, TEXTS_AT_ONCE))):
                    prints, bounds = _distinct_sets(part, words)
                    for k in range(len(part)):
                        row, own = first + at + k, prints[bounds[k] : bounds[k + 1]]
                        if chunks[row] != chunk:
                            chunk, sets, leader = chunks[row], {}, {}
                        if others[row] is None:
                            sets[ids[row]] = own.copy()
                            continue
                        for b in others[row]:
                            i, j = top(ids[row]), top(b)
                            small, large = sorted((len(own), len(sets[b])))
                            if i == j or 100 * small < similar * large:
                                continue
                            both = len(np.intersect1d(own, sets[b], assume_unique=True))
                            if 100 * both >= similar * (small + large - both):
                                leader[i] = j
                                found.append((ids[row], b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return check


def _links(docs: DataFrame, sizes: DataFrame, pairs: DataFrame, words: int, similar: int) -> DataFrame:
    """The confirmed pairs.

    Pairs are dealt to chunks by the smallest partner of their larger document, which
    most members of a group have in common, and in large groups by the larger
    document itself. A chunk holds the sets of
    its larger documents, CHUNK_SHINGLES on average at most, and reads the texts
    of the smaller ones one after another. sizes has doc_id and n_shingles.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min("b").alias("first")).select(F.col("a").alias("b"), F.least("a", "first").alias("first"))
    group = pairs.join(first, "b").groupBy("b").agg(F.min("first").alias("group")).join(sizes.select(F.col("doc_id").alias("b"), "n_shingles"), "b").checkpoint()
    parts = group.groupBy("group").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).alias("parts"))
    chunks = group.join(parts, "group").select("b", F.xxhash64("group", F.pmod(F.hash("b"), "parts")).alias("chunk"))
    placed = pairs.join(chunks, "b").select("a", "b", "chunk").checkpoint()
    ends = F.explode(F.array(F.struct(F.col("a").alias("doc_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("doc_id"), F.lit(None).cast("long").alias("other"))))
    uses = placed.select("chunk", ends.alias("end")).groupBy("chunk", "end.doc_id", F.isnull("end.other").alias("held")).agg(F.collect_list("end.other").alias("others"))
    uses = uses.select("chunk", "doc_id", F.when(~F.col("held"), F.col("others")).alias("others"))
    rows = compress_texts(docs.select("doc_id", "text")).join(uses, "doc_id").select("chunk", "doc_id", "others", "text")
    sorted_rows = rows.repartition("chunk").sortWithinPartitions("chunk", F.col("others").isNotNull())
    return sorted_rows.mapInArrow(_confirm(words, similar), "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, similar: int = 80) -> DataFrame:
    """Groups of documents that are linked, directly or through others.

    Two documents are linked when 100 * shared shingles >= similar * all their
    shingles. A document with fewer words than a shingle has one shingle, its
    whole word sequence; one without words (or text) has none and is linked with
    nothing. Letters A-Z count as lower case. Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether that is
    the document itself).
    """
    common = _common_shingles(docs, words)
    schema = "doc_id long, n_shingles long, set_key binary, signature binary, digest binary, rarest array<long>"
    sketches = docs.select("doc_id", "text").mapInArrow(_signatures(words, TREES, similar, common), schema).checkpoint()
    some = sketches.where("n_shingles > 0")
    classes = some.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    distinct = some.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").drop("set_key").checkpoint()

    joined, grouped = None, distinct.withColumn("component", F.col("doc_id"))
    for trees, nearest in (*PASSES, (0, 0)):
        pairs = (_candidates(grouped, trees, nearest) if trees else _apart(grouped, similar)).checkpoint()
        free_shuffles(docs.sparkSession)
        found = _links(docs, distinct, pairs, words, similar)
        if joined is not None:
            found = found.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))
        # Under its own name again: the plan before the checkpoint would keep the shuffled texts on disk.
        found = found.checkpoint()
        free_shuffles(docs.sparkSession)
        joined = connected_components(found)
        free_shuffles(docs.sparkSession)
        grouped = distinct.join(joined, F.col("doc_id") == F.col("node"), "left").select(*distinct.columns, F.coalesce("component", "doc_id").alias("component"))
    members = classes.join(joined, F.col("first_id") == F.col("node"), "left")
    members = members.select("set_key", F.coalesce("component", "first_id").alias("class_component"))
    out = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(members, "set_key", "left")
    component = F.coalesce("class_component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one document, that of the smallest id, of each near-duplicate group. Null and empty texts are all kept."""
    name = unused(docs, "dropped")
    others = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias(name))
    return docs.join(others, docs["doc_id"] == F.col(name), "left_anti")
