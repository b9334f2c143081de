"""Groups of near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked when they differ in a few bits.  The search uses the
generalised pigeonhole principle: the 64 bits are split into parts with a
threshold each, such that the thresholds plus one add up to the distance plus
one.  Linked fingerprints then lie within the threshold of at least one part.
Correlated bits share a part, and dynamic programming gives each part the
threshold that keeps the estimated number of probes and candidates lowest.  The
estimate comes from a bounded sample and affects speed alone.

Near copies may come by the thousand, so their pairs are never listed.  Each
bucket first links its members to a few of them; after that, only pairs that would
join different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.components import connected_components
from folioflow.llm.memory import tidy
from folioflow.llm.staging import staged

SAMPLE = 1500
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    last = min(shingle, len(starts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[last:])], np.uint64)
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        piece = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """Return ``doc_id, fingerprint`` with the 64 bits in a signed long."""
    @tidy
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": values.view(np.int64)})

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(of, "doc_id long, fingerprint long"))


def _groups(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of equal size, correlated bits together."""
    with np.errstate(all="ignore"):
        close = np.nan_to_num(np.abs(np.corrcoef(bits.T)), nan=1.0)
    left, groups = list(range(64)), []
    for k in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) // k:
            group.append(left.pop(int(np.argmax(close[np.ix_(group, left)].sum(axis=0)))))
        groups.append(group)
    return groups


def plan_parts(sample: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Choose the parts' bits and thresholds for ``n`` fingerprints; a part may go unused."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int16)
    best = (float("inf"), [])
    for parts in range(1, distance + 2):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by the thresholds plus one used so far
        for group in _groups(bits, parts):
            own = bits[:, group].astype(np.float32)
            ones = own.sum(axis=1)
            apart = (ones[:, None] + ones[None, :] - 2 * own @ own.T)[np.triu_indices(len(own), 1)]
            cost = [0.0]
            for t in range(distance + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                near = max(float((apart <= t).mean()) if len(apart) else 0, probes / 2.0 ** len(group))
                cost.append(n * probes + 0.1 * n * n * near)
            after: dict[int, tuple[float, list]] = {}
            for used, (total, chosen) in plans.items():
                for t in range(-1, distance + 1 - used):
                    new = (total + cost[t + 1], [*chosen, (group, t)])
                    after[used + t + 1] = min(after.get(used + t + 1, new), new, key=lambda x: x[0])
            plans = after
        best = min(best, plans[distance + 1], key=lambda x: x[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links(values: DataFrame, distance: int) -> DataFrame:
    """Links that connect all ``values(fingerprint, copies)`` within reach of each other, without listing all pairs."""
    spark = values.sparkSession
    sample = [r.fingerprint for r in values.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()]
    plan = plan_parts(np.array(sample, np.int64).view(np.uint64), max(1, values.count()), distance)
    masks = [sum(1 << b for b in group) for group, _ in plan]
    probes = [(part, masks[part], sum(1 << b for b in flipped)) for part, (group, threshold) in enumerate(plan)
              for k in range(threshold + 1) for flipped in combinations(group, k)]
    bucket = ["part", "bucket"]

    def index(df: DataFrame) -> DataFrame:
        """The bucket of each fingerprint in every part."""
        return (df.select("*", F.posexplode(F.lit([_signed(m) for m in masks])).alias("part", "mask"))
                .withColumn("bucket", F.expr("fingerprint & mask")).drop("mask"))

    def probe(df: DataFrame) -> DataFrame:
        """Every bucket that may hold fingerprints linked to each one."""
        parts, part_masks, flips = zip(*probes)
        of = lambda values: F.get(F.lit(list(values)), F.col("at"))
        return (df.select("*", F.posexplode(F.lit([_signed(x) for x in flips])).alias("at", "flip"))
                .withColumn("part", of(parts))
                .withColumn("bucket", F.col("fingerprint").bitwiseAND(of(map(_signed, part_masks)))
                            .bitwiseXOR(F.col("flip")))
                .drop("at", "flip").withColumnsRenamed({"fingerprint": "a", "root": "root_a"}))

    near = f"bit_count(a ^ b) <= {distance}"
    # The fingerprint of most documents lies in the middle of its near copies; the others catch outliers.
    leaders = (index(values).groupBy(*bucket)
               .agg(F.array(F.expr("max_by(fingerprint, struct(copies, fingerprint))"), F.min("fingerprint"),
                            F.max("fingerprint"), F.expr("min_by(fingerprint, xxhash64(fingerprint))")).alias("b"))
               .select(*bucket, F.explode(F.array_distinct("b")).alias("b")))
    stars = staged(probe(values.select("fingerprint")).join(leaders, bucket).filter(f"a != b and {near}").select("a", "b"), "stars")
    roots = staged(values.select("fingerprint").join(connected_components(stars).withColumnRenamed("node", "fingerprint"),
                               "fingerprint", "left")
                   .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")), "roots")

    # In each bucket, all but the most frequent group are compared with everything else.
    members = index(roots)
    main = (members.groupBy(*bucket, "root").count()
            .groupBy(*bucket).agg(F.expr("max_by(root, struct(count, root))").alias("main")))
    main = staged(main, "buckets")
    members = members.withColumnsRenamed({"fingerprint": "b", "root": "root_b"})
    probing = probe(roots)
    minor = probing.join(main, bucket).filter("root_a != main").drop("main").join(members, bucket)
    rest = probing.join(members.join(main, bucket).filter("root_b != main").drop("main"), bucket)
    between = (minor.filter(f"root_a != root_b and {near}").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
               .unionAll(rest.filter(f"root_a != root_b and {near}")
                         .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))))
    return between.distinct().unionAll(roots.select(F.col("fingerprint").alias("a"), F.col("root").alias("b")))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints that differ in at most ``distance`` bits.  Shingles are
    ``shingle`` words, A-Z in lower case; a shorter text is one shingle.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Only ``doc_id``
    and ``text`` are read.  An empty table gives an empty table.
    """
    own = staged(fingerprints(documents, shingle), "fingerprints")
    values = staged(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")),
                    "distinct_fingerprints")
    roots = connected_components(_links(values.drop("first"), distance))
    labelled = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    ids = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    named = labelled.join(ids, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group of near copies."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
