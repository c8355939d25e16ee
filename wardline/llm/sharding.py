"""Balanced label propagation: linked documents move to a common shard.

Documents are linked by sharing a group value (here: equal texts). Large groups are
placed first, in as few shards as hold them. The others start in shards by hash. In every round each document looks at how its group is spread
over the shards and asks for the shard with most of its group; moves are granted
under quotas, so no shard gets more linked documents than its capacity. Votes
travel as one row for each group and shard, never as pairs of documents.

In the end documents get exact places: shard sizes differ by one at most, and
only documents beyond a shard's capacity fill the gaps of other shards: unlinked
ones first, then those of groups in several shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from wardline.llm.texts import read_table
from wardline.session import scratch_root

BUCKET_ROWS = 20_000
#: Groups of more than this part of a shard are placed one by one.
LARGE = 50
_SPREAD = StructType([StructField("shard", IntegerType()), StructField("n", LongType())])


def numbered(rows: DataFrame, by: list[str], order: list[str], spread: Column, total: int, out: str) -> DataFrame:
    """Number the rows of each ``by`` group 0, 1, ... in any order that keeps ``order`` first.

    Groups are cut into buckets of about BUCKET_ROWS by ``spread``; only buckets
    are sorted in one task, and bucket sizes (a small table) give their offsets.
    """
    n_buckets = max(1, -(-total // BUCKET_ROWS))
    rows = rows.withColumn("__bucket", F.pmod(spread, F.lit(n_buckets)))
    keys = [*by, *order, "__bucket"]
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy(*order, "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "size", "text_crc32")) - 1
    return (rows.withColumn("__place", within).join(starts, keys)
            .withColumn(out, (F.col("__start") + F.col("__place")).cast("long")).drop("__bucket", "__place", "__start"))


def place_large(sizes: dict, free: list[int]) -> dict:
    """Shards and counts of each large group; takes what they need from ``free``.

    The largest come first. A group fills whole shards until its rest fits into one,
    and then takes the shard that leaves least room.
    """
    placed: dict = {}
    for group, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        placed[group] = []
        while size:
            fitting = [s for s, n in enumerate(free) if n >= size]
            shard = min(fitting, key=lambda s: free[s]) if fitting else free.index(max(free))
            n = min(size, free[shard])
            placed[group].append((shard, n))
            free[shard] -= n
            size -= n
    return placed


def accepted_shares(moves: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The share of incoming documents that each shard can take, given those that leave it; moves are (from, to): count."""
    asked, shares = [0] * len(room), [1.0] * len(room)
    for (_, to), n in moves.items():
        asked[to] += n
    for _ in range(100):
        left = list(map(float, room))
        for (start, to), n in moves.items():
            left[start] += shares[to] * n
        shares = [max(0.0, min(1.0, x / n)) if n else 1.0 for x, n in zip(left, asked)]
    return shares


def propagate(linked: DataFrame, free: list[int], rounds: int) -> DataFrame:
    """(group, spread) after moving linked documents between shards for ``rounds`` rounds.

    A group asks for its most frequent shard. Per round a shard accepts as many
    incoming documents as its free places and those that leave allow, by a hash of
    the group, so that accepted groups arrive whole. Ties and luck are drawn anew in
    each round: a refused group gets another chance.
    """
    spread = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    for k in range(rounds):
        # the spread of a group over the shards is the state: at most one row for each group and shard
        target = spread.groupBy("group").agg(F.max_by("shard", F.struct("n", F.xxhash64("group", "shard", F.lit(k)))).alias("target"))
        asked = spread.join(target, "group")
        flows = asked.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()  # a row for each pair of shards
        moves = {(r["shard"], r["target"]): r["n"] for r in flows if r["shard"] != r["target"]}
        if not moves:
            break
        room = [n - sum(r["n"] for r in flows if r["shard"] == s) for s, n in enumerate(free)]
        share = F.element_at(F.array(*map(F.lit, accepted_shares(moves, room))), F.col("target") + 1)
        luck = F.pmod(F.xxhash64("group", F.lit(17 + k)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        to = F.when(luck < share, F.col("target")).otherwise(F.col("shard"))
        spread = (asked.select("group", to.alias("shard"), "n").groupBy("group", "shard")
                  .agg(F.sum("n").alias("n")).checkpoint())
    return spread.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("spread"))


def balanced_shards(docs: DataFrame, group: Column, shards: int = 16, rounds: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Put every row into a shard; shard sizes differ by one row at most.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard). Rows with
    equal ``group`` are linked; a null group links with nothing. A group that is
    larger than a shard fills several. Null texts have size 1 and the checksum of
    no bytes. Repeated rows get places of their own.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
                       F.crc32(whole.cast("binary")).alias("text_crc32"), group.alias("group")).checkpoint()
    total = rows.count()
    if not total:
        return _result(rows.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0)))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    many = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & F.col("group").isNotNull()).checkpoint()
    # no more than LARGE for each shard
    large, free = {r["group"]: r["n"] for r in many.where(F.col("n") * LARGE > total / shards).collect()}, list(quota)
    large = spark.createDataFrame(list(place_large(large, free).items()), StructType([
        rows.schema["group"], StructField("spread", ArrayType(_SPREAD))]))
    # the other documents start where large groups leave room, in proportion to it
    at, home, start = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(1, sum(free)))), F.lit(0), sum(free)
    for s in reversed(range(shards)):
        home, start = F.when(at >= start, home).otherwise(F.lit(s)), start - free[s]
    nodes = (rows.join(many.select(F.col("group").alias("linked")), F.col("group") == F.col("linked"), "left")
             .select("doc_id", "size", "text_crc32", F.col("linked").alias("group"), home.alias("shard")).checkpoint())
    small = nodes.where(F.col("group").isNotNull()).join(F.broadcast(large), "group", "left_anti")
    nodes = nodes.join(propagate(small, free, rounds).unionByName(large), "group", "left")
    luck = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    counts = F.aggregate("spread", F.lit(0).cast("long"), lambda n, x: n + x["n"])
    # a document falls into the shards of its group in proportion to the group's final spread
    pick = F.aggregate("spread", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("shard")), lambda at, x: F.struct(
        (at["n"] + x["n"]).alias("n"), F.when((at["shard"] < 0) & (luck * counts < at["n"] + x["n"]), x["shard"])
        .otherwise(at["shard"]).alias("shard")))["shard"]
    asked = nodes.select("doc_id", "size", "text_crc32", F.coalesce(pick, "shard").alias("shard"),
                         F.when(F.col("group").isNull(), 2).when(F.size("spread") > 1, 1).otherwise(0).alias("free")).checkpoint()
    placed = numbered(asked, ["shard"], ["free"], F.xxhash64("doc_id", "size"), total, "slot").checkpoint()
    held = {r["shard"]: r["n"] for r in asked.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row for each shard
    limit = F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    stay = placed.where(F.col("slot") < limit).select("doc_id", "size", "text_crc32", "shard", "slot")
    over = placed.where(F.col("slot") >= limit).withColumn("all", F.lit(0))
    over = numbered(over.drop("slot"), ["all"], ["free"], F.xxhash64("doc_id", "size"), total, "place")
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        gap = quota[s] - min(quota[s], held.get(s, 0))
        here = (F.col("place") >= start) & (F.col("place") < start + gap)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("place") - start + (quota[s] - gap)).otherwise(slot)
        start += gap
    moved = over.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot"))
    return _result(stay.unionByName(moved))


def _result(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                       F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a folder in 16 shards, copies of one text together."""
    return balanced_shards(read_table(spark, data_dir, "documents"), F.sha2(F.coalesce("text", F.lit("")), 256))
