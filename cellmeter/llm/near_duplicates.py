"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. A document becomes its set of word shingles, and the set a MinHash signature. Documents
   with equal sets form one class, which takes part once.
2. Signatures are cut into bands; classes that agree on a whole band are candidates.
3. A candidate pair's signatures are compared batch by batch. After each batch, the posterior
   probability that the pair's similarity reaches the threshold is known; once it is
   below the chosen miss probability, the pair is dropped.
4. Survivors are verified on their full shingle sets.

Large groups do not turn into all their pairs. Within a band's bucket, every class is first compared
with the bucket's hub, the class that shares the most buckets. Two classes that are not both linked with the
hub can only be linked with each other if they share edits of it, so only such pairs follow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.common import WordHashes, fresh_name, map_batches, mix64, saved, shingle_hashes, texts_of
from cellmeter.llm.components import connected_components


_HASHES = WordHashes()


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: words of a shingle; similarity in percent from which documents are linked; bands and
    rows of the signature; probability of dropping a true link; values compared at a time.

    With 30 bands of 5, a pair at 80 % is a candidate with probability 1 - 7e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5
    miss_probability: float = 1e-6
    batch: int = 30

    @property
    def size(self) -> int:
        return self.bands * self.rows


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def shingle_set(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``n`` words; a shorter text is one shingle, and no words give none."""
    if not words:
        return set()
    return set(zip(*(words[i:] for i in range(min(n, len(words))))))


def hashed_set(words: list[bytes], n: int) -> np.ndarray:
    """64-bit hashes of the distinct shingles, sorted."""
    return np.unique(shingle_hashes(_HASHES.of(words), min(n, len(words)))) if words else np.zeros(0, np.uint64)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """MinHash signature: the least value of the set under each of ``size`` hash functions."""
    seeds = mix64(np.arange(1, size + 1, dtype=np.uint64))
    factors, low = seeds | np.uint64(1), np.full(size, np.iinfo(np.uint64).max)
    step = max(1, (1 << 17) // size)
    for i in range(0, len(hashes), step):
        np.minimum(low, (hashes[i : i + step, None] * factors + seeds).min(axis=0), out=low)
    return low


def pruning_limits(settings: NearDuplicates) -> list[int]:
    """For each batch end, the least number of matches with which a pair goes on.

    With a uniform prior, m matches among n values leave the similarity Beta(m + 1, n - m + 1)
    distributed. One byte of each value is compared, so different values match once in 256.
    """
    t = settings.percent / 100
    t = t + (1 - t) / 256
    limits = []
    for n in range(settings.batch, settings.size + 1, settings.batch):
        # P(Beta(m + 1, n - m + 1) >= t) = P(Binomial(n + 1, t) <= m)
        terms = [math.comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(n + 2)]
        reached = np.cumsum(terms)
        limits.append(int(np.searchsorted(reached, settings.miss_probability)))
    return limits


def survivors(a: np.ndarray, b: np.ndarray, settings: NearDuplicates) -> np.ndarray:
    """Indices of the signature pairs that no batch rules out."""
    open_, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, limit in enumerate(pruning_limits(settings)):
        part = slice(i * settings.batch, (i + 1) * settings.batch)
        matches = matches + (a[open_, part] == b[open_, part]).sum(axis=1)
        going = matches >= limit
        open_, matches = open_[going], matches[going]
    return open_


def _signatures(docs: DataFrame, settings: NearDuplicates) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, bytes) per row; no bands for an empty set."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, bands, brief = [], [], [], []
        salt = mix64(np.arange(settings.bands, dtype=np.uint64))
        for text in texts_of(rows):
            hashes = hashed_set(words_of(text), settings.shingle_words)
            sizes.append(len(hashes))
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            if len(hashes):
                values = signature(hashes, settings.size)
                band = salt.copy()
                for column in values.reshape(settings.bands, settings.rows).T:
                    band = mix64(band ^ column)
                bands.append(band.view(np.int64))
                brief.append((values >> np.uint64(56)).astype(np.uint8).tobytes())
            else:
                bands.append(None)
                brief.append(None)
        return pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                rows.column("row_key"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(brief, pa.binary()),
            ],
            ["doc_id", "row_key", "n_shingles", "set_key", "bands", "brief"],
        )

    schema = "doc_id long, row_key long, n_shingles long, set_key binary, bands array<long>, brief binary"
    return map_batches(docs, batch, schema)


def _joined(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both nodes, as a_value and b_value."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(column).alias(f"{side}_value")), side)
    return pairs.select("a", "b", "a_value", "b_value")


def _likely(pairs: DataFrame, classes: DataFrame, settings: NearDuplicates) -> DataFrame:
    """The pairs (a, b) whose signatures leave a link possible."""

    def prune(rows: pa.RecordBatch) -> pa.RecordBatch:
        a, b = (
            np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, settings.size)
            for c in ("a_value", "b_value")
        )
        return rows.select(["a", "b"]).take(pa.array(survivors(a, b, settings)))

    # Saved so that its true size decides how the texts are joined.
    return saved(map_batches(_joined(pairs, classes, "brief"), prune, "a long, b long"), "likely-pairs")


def edits_of(
    first: set[tuple[bytes, ...]], second: set[tuple[bytes, ...]], percent: int
) -> tuple[bool, list[int], int]:
    """Whether two shingle sets are linked, the hashes of the shingles in only one of them, and
    how many of these another set must be checked for.

    Let D(x) be the edits between an original and x. If x is not linked with the original but is linked with y,
    then x and y share more than (|D(y)| - c * (added - missing)) / 2 of y's edits, where c = (1 - t) / (1 + t).
    So at least one of the first ``checked`` edits of y is among x's, in any fixed order.
    """
    added, missing = second - first, first - second
    shared = len(first) - len(missing)
    linked = 100 * shared >= percent * (shared + len(added) + len(missing))
    total = len(added) + len(missing)
    # The least whole number over the bound, in whole numbers throughout.
    bound, scale = total * (100 + percent) - (100 - percent) * (len(added) - len(missing)), 2 * (100 + percent)
    checked = total - bound // scale
    edits = [xxhash.xxh3_64_intdigest(b" ".join(s)) - (1 << 63) for s in added | missing]
    return linked, edits, min(checked, total)


def _compared(likely: DataFrame, texts: DataFrame, settings: NearDuplicates) -> DataFrame:
    """(a, b, linked, edits, checked, size) for each pair, from the full shingle sets; ``size`` is b's."""

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        results, held = [], (None, set())
        for a, first, second in zip(*(rows.column(c).to_pylist() for c in ("a", "a_value", "b_value"))):
            if a != held[0]:
                held = a, shingle_set(words_of(first), settings.shingle_words)
            other = shingle_set(words_of(second), settings.shingle_words)
            results.append((*edits_of(held[1], other, settings.percent), len(other)))
        linked, edits, checked, sizes = zip(*results)
        columns = [pa.array(linked), pa.array(edits, pa.list_(pa.int64())), *(pa.array(c, pa.int32()) for c in (checked, sizes))]
        return pa.RecordBatch.from_arrays(
            [rows.column("a"), rows.column("b"), *columns], ["a", "b", "linked", "edits", "checked", "size"]
        )

    schema = "a long, b long, linked boolean, edits array<long>, checked int, size int"
    return saved(map_batches(_joined(likely, texts, "text"), compare, schema), "compared-pairs")


def _hubs(buckets: DataFrame) -> DataFrame:
    """(bucket, a, a_size): the member that shares the most buckets, which is the original if it is there."""
    shared = buckets.groupBy("node").agg(F.sum("members").alias("shared"))
    best = F.max(F.struct("shared", F.negative("node").alias("order"), "size"))
    return (
        buckets.join(shared, "node")
        .groupBy("bucket")
        .agg(best.alias("best"))
        .select("bucket", F.negative("best.order").alias("a"), F.col("best.size").alias("a_size"))
    )


def _centred(compared: DataFrame) -> DataFrame:
    """(a, centre): for each hub with unlinked members, the member nearest to what most of them have in common.

    Seen from another hub, all members share the edits that undo the hub's own.
    """
    groups = compared.groupBy("a").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("unlinked"))
    groups = groups.where("unlinked > 0 and members > 2")
    edits = compared.join(groups, "a").select("a", "b", "members", F.explode("edits").alias("edit"))
    common = edits.groupBy("a", "edit", "members").agg(F.count("*").alias("n")).where("2 * n > members")
    undone = common.groupBy("a").agg(F.count("*").alias("hub_edits"))
    shared = edits.join(common.select("a", "edit"), ["a", "edit"]).groupBy("a", "b").agg(F.count("*").alias("shared"))
    own = compared.join(shared, ["a", "b"]).join(undone, "a")
    own = own.withColumn("own", F.size("edits") - 2 * F.col("shared") + F.col("hub_edits")).where("own < hub_edits")
    return own.groupBy("a").agg(F.min(F.struct("own", "b")).alias("least")).select("a", F.col("least.b").alias("centre"))


def _sharing_edits(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of members of one hub of which x is not linked with the hub, and that share one of the edits
    that y must be checked for, the rarest first.

    Linked members share at least (|D(x)| + |D(y)| - c * (|x| + |y|)) / 2 edits. The first edit that they share must leave
    room for as many in both.
    """
    edits = compared.select(
        "a", "b", "linked", "checked", "size", F.size("edits").alias("all"), F.explode("edits").alias("edit")
    )
    known = edits.groupBy("a", "edit").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("unlinked"))
    edits = edits.join(known.where("members > 1 and unlinked > 0"), ["a", "edit"])
    # Edits that no other member has, or no unlinked one, stand before all others in the order.
    member = Window.partitionBy("a", "b")
    place = F.row_number().over(member.orderBy("members", "edit")) + F.col("all") - F.count("*").over(member)
    edits = edits.withColumn("place", place).withColumn("room", F.col("all") - F.col("place") + 1)
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("all", "size", "room")]
    unlinked = edits.where(~F.col("linked")).select("a", "edit", F.col("b").alias("x"), *side("x"))
    checked = edits.where("place <= checked").select("a", "edit", F.col("b").alias("y"), *side("y"))
    scale = 100 + percent
    least = scale * (F.col("x_all") + F.col("y_all")) - (100 - percent) * (F.col("x_size") + F.col("y_size"))
    enough = 2 * scale * F.least("x_room", "y_room") >= least
    return unlinked.join(checked, ["a", "edit"]).where((F.col("x") != F.col("y")) & enough).select("x", "y")


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough: the smaller one bounds what they share."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _open_pairs(
    tested: DataFrame, likely: DataFrame, compared: DataFrame, centred: DataFrame, percent: int
) -> DataFrame:
    """Pairs of a bucket that may be linked though one of them is not linked with the bucket's hub.

    If that one is near the hub, it must share edits with its partner, and is only paired with members that do. If it is
    far from the hub, its partner cannot be linked with the hub either. Pairs in one component already are left out.
    """
    near = _sharing_edits(centred, percent)
    far = tested.join(likely, ["a", "b"], "left_anti").select("bucket", F.col("b").alias("x"), F.col("b_size").alias("x_size"))
    unlinked = tested.join(compared.where("linked"), ["a", "b"], "left_anti")
    unlinked = unlinked.select("bucket", F.col("b").alias("y"), F.col("b_size").alias("y_size"))
    far = far.join(unlinked, "bucket").where((F.col("x") != F.col("y")) & _sizes_allow("x_size", "y_size", percent))
    far = far.select("x", "y")

    pairs = near.unionByName(far).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    done = compared.select("a", "b").unionByName(tested.select("a", "b"))
    done = done.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(done, ["a", "b"], "left_anti")
    found = connected_components(compared.where("linked"))
    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
    return pairs.where("in_a is null or in_b is null or in_a <> in_b").select("a", "b")


def near_duplicate_components(docs: DataFrame, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept, row_key) per row of ``docs`` (doc_id, text).

    Two documents are linked if their shingle sets' intersection is at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks that document. A text that is missing
    or has no words has no shingles and is linked with nothing, not even its like. Rows with equal text
    are linked; of repeated rows with one doc_id, all are kept or none. A row without a doc_id is
    kept only if nothing in its component has one. ``row_key`` is a hash of doc_id and text. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", row_key().alias("row_key"))
    signed = saved(_signatures(docs, settings), "signatures")
    classes = saved(
        signed.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
            F.first("brief").alias("brief"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    bands = classes.select("node", "size", F.explode("bands").alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = saved(bands.join(sizes, "bucket"), "buckets")
    involved = buckets.select("node").distinct().join(classes.select("node", "doc_id", "set_key"), "node")
    texts = saved(_texts_of_classes(docs, involved, settings), "texts")

    members = buckets.select("bucket", F.col("node").alias("b"), F.col("size").alias("b_size"))
    tested = saved(members.join(_hubs(buckets), "bucket").where("a <> b"), "pairs")
    # Distances obey the triangle inequality: a pair under this lower limit has no linked neighbour in common.
    near = replace(settings, percent=max(0, 2 * settings.percent - 100))
    comparable = tested.where(_sizes_allow("a_size", "b_size", near.percent)).select("a", "b").distinct()
    likely = _likely(comparable, classes, near)
    compared = _compared(likely, texts, settings)
    centres = saved(_centred(compared), "centres")
    moved = compared.join(centres, "a")
    moved = moved.select("b", "centre").unionByName(centres.select(F.col("a").alias("b"), "centre"))
    moved = moved.where("b <> centre").select(F.col("centre").alias("a"), "b").distinct()
    moved = _compared(saved(moved, "pairs"), texts, settings)
    centred = compared.join(centres, "a", "left_anti").join(moved, ["a", "b"], "left_anti").unionByName(moved)
    compared = compared.unionByName(moved)
    open_pairs = saved(_open_pairs(tested, likely, compared, centred, settings.percent), "pairs")
    rest = _compared(_likely(open_pairs, classes, settings), texts, settings)
    links = compared.unionByName(rest).where("linked")

    found = classes.select("node", "set_key", "doc_id").join(connected_components(links), "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = found.where(F.col("component").isNotNull()).join(least, "component").select("set_key", "component_id")
    result = signed.select("doc_id", "row_key", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.equal_null("doc_id", component).alias("kept"),
        "row_key",
    )


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def without_near_duplicates(docs: DataFrame, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row of each component of ``docs``, with all its columns: the smallest doc_id; of equal rows, one.

    Texts without words stay.
    """
    found = near_duplicate_components(docs, settings)
    dropped = saved(found.where(~F.col("kept")).select("row_key").distinct(), "dropped-rows")
    repeated = saved(
        found.where("kept").groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key"),
        "repeated-rows",
    )
    key = fresh_name(docs, "row_key")
    dropped, repeated = (d.withColumnRenamed("row_key", key) for d in (dropped, repeated))
    rows = docs.withColumn(key, row_key()).join(dropped, key, "left_anti")
    once = rows.join(repeated, key, "left_semi").dropDuplicates([key])
    return rows.join(repeated, key, "left_anti").unionByName(once).select(*docs.columns)


def _texts_of_classes(docs: DataFrame, involved: DataFrame, settings: NearDuplicates) -> DataFrame:
    """(node, text) of one document of each class; rows that only share its doc_id are left out."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        keys = (
            xxhash.xxh3_128_digest(hashed_set(words_of(t), settings.shingle_words).tobytes())
            for t in texts_of(rows)
        )
        same = [k == wanted for k, wanted in zip(keys, rows.column("set_key").to_pylist())]
        return rows.select(["node", "text"]).filter(pa.array(same))

    doc_id = docs["doc_id"].eqNullSafe(involved["doc_id"])
    rows = docs.join(involved, doc_id).select("node", "set_key", "text")
    return map_batches(rows, batch, "node long, text string")
