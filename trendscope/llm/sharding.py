"""Splitting a corpus into shards of even size that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.running import running_total
from trendscope.workspace import stored

#: A group is moved in up to so many parts, so that a large one can fill several shards.
PARTS = 1024
#: Groups of more than this fraction of a shard may have to be split; there are few of them.
LARGE = 1 / 64
#: What label propagation leaves over fills the shards in classes of size, largest first; the logarithms to
#: base 2 of sizes of a class differ by less than this.
CLASS_BITS = 4


def interval(at: Column, ends: list[float]) -> Column:
    """Number of ``ends`` at or before ``at``, at most ``len(ends) - 1``."""
    passed = F.size(F.filter(F.array(*map(F.lit, ends[:-1])), lambda e: e <= at)) if len(ends) > 1 else F.lit(0)
    return passed.cast("int")


def _loads(units: DataFrame, shards: int) -> list[int]:
    loads = [0] * shards
    for r in units.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():  # one row for each shard
        loads[r["shard"]] = int(r["bytes"])
    return loads


def homes_of_large(groups: list[tuple[bytes, int, int]], shards: int, capacity: float) -> list[tuple]:
    """``link, homes, ends`` for groups ``link, bytes, parts``: their shards, and up to which byte each goes there.

    Largest first, each group goes whole to the fullest shard that it fits.  Then the others
    fill the emptiest shards, one after another; a group of one part stays whole even so.
    """
    loads, homes, others = [0.0] * shards, [], []
    for link, size, parts in sorted(groups, key=lambda g: (-g[1], g[0])):
        fitting = [k for k in range(shards) if loads[k] + size <= capacity]
        if fitting:
            home = max(fitting, key=loads.__getitem__)
            loads[home] += size
            homes.append((link, [home], [float(size)]))
        else:
            others.append((link, size, parts))
    for link, size, parts in others:
        own, ends, done = [], [], 0.0
        for home in sorted(range(shards), key=loads.__getitem__):
            last = parts == 1 or size - done <= capacity - loads[home] or len(own) == shards - 1
            taken = size - done if last else max(0.0, capacity - loads[home])
            loads[home] += taken
            done += taken
            own.append(home)
            ends.append(done)
            if last:
                break
        homes.append((link, own, ends))
    return homes


def gather_links(units: DataFrame, shards: int, capacity: float) -> DataFrame:
    """Balanced label propagation over ``link, part, bytes, shard``: linked parts move together.

    In each round a link calls its parts to the shard that holds most of its bytes, among
    shards with room.  Parts follow in pseudorandom order while the shard has room.  A part
    never moves to where its link has less than where it is.  Thus every move joins more of
    the link than it parts, so the rounds come to an end: when no part can move.
    """
    while True:
        loads = _loads(units, shards)
        room = F.array(*(F.lit(int(capacity - x)) for x in loads))
        held = units.groupBy("link", "shard").agg(F.sum("bytes").alias("held"))
        best = held.where(F.element_at(room, F.col("shard") + 1) > 0).groupBy("link").agg(
            F.max(F.struct("held", (-F.col("shard")).alias("minus"))).alias("best"))
        calls = held.join(best, "link").select(
            "link", "shard", (-F.col("best.minus")).alias("target"),
        ).where((F.col("shard") != F.col("target")) & (F.col("held") <= F.col("best.held")))
        moving = stored(units.join(calls, ["link", "shard"]), "shard_calls")
        if moving.isEmpty():
            return units
        moving = running_total(moving, "target", "bytes", ["link", "part"], "queue")
        moving = moving.where(F.col("queue") + F.col("bytes") <= F.element_at(room, F.col("target") + 1))
        moving = stored(moving.select("link", "part", "target"), "shard_moves")
        if moving.isEmpty():
            return units
        units = stored(units.join(moving, ["link", "part"], "left").select(
            "link", "part", "bytes", F.coalesce("target", "shard").alias("shard")), "shard_units")


def gather_groups(parts: DataFrame, room: list[float]) -> DataFrame:
    """Balanced label propagation over ``link, part, bytes`` of groups that each fit a shard: ``link, bytes, shard``.

    The parts of a group start apart, in pseudorandom shards.  In each round a group calls all its parts to the
    shard that holds most of its bytes, and they follow if the shard has ``room``.  As all parts leave where
    they were, shards exchange parts and full ones do not stop them.  A shard that has to refuse a group takes part
    in no further round.  The rounds end when no group has a part in a shard that still does; groups that are
    left then are not in the result.
    """
    ends = [sum(room[:k + 1]) for k in range(len(room))]
    at = F.pmod(F.xxhash64("link", "part"), F.lit(1 << 30)) * F.lit(ends[-1] / (1 << 30))
    held = stored(parts.groupBy("link", interval(at, ends).alias("shard")).agg(F.sum("bytes").alias("held")), "shard_apart")
    settled, room = held.select("link", F.col("held").alias("bytes"), "shard").limit(0), list(room)
    while True:
        best = F.struct("held", F.xxhash64("link", "shard"), "shard")  # equal holders by lot
        calls = held.groupBy("link").agg(F.sum("held").alias("bytes"), F.max(F.when(
            F.element_at(F.array(*map(F.lit, room)), F.col("shard") + 1) > 0, best))["shard"].alias("shard"))
        calls = stored(calls.where("shard is not null"), "shard_group_calls")
        if calls.isEmpty():
            return settled
        fits = F.col("queue") + F.col("bytes") <= F.element_at(F.array(*map(F.lit, room)), F.col("shard") + 1)
        calls = stored(running_total(calls, "shard", "bytes", ["link"], "queue").withColumn("fits", fits), "shard_groups")
        settled = settled.unionByName(calls.where("fits").select("link", "bytes", "shard"))
        for r in calls.groupBy("shard").agg(F.sum(F.when(F.col("fits"), F.col("bytes"))).alias("bytes"),
                                            F.every("fits").alias("all")).collect():  # one row for each shard
            room[r["shard"]] = room[r["shard"]] - (r["bytes"] or 0) if r["all"] else 0.0
        held = stored(held.join(calls.where("not fits").select("link"), "link", "left_semi"), "shard_apart")


def shard_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one, and shards get near equal sums of it.
    Documents with equal texts are linked, and label propagation brings them together in a shard.  Only a
    group of more than 1/64 of a shard that fits no shard whole, beside other such groups, spreads over as few as
    it finds.  ``slot`` numbers the documents of a shard from 0 without gaps.  The result
    depends only on ids and texts.  Rows that repeat an id and text stay together.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = stored(rows.select(
        "id", (F.octet_length("text") + F.lit(1)).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.unhex(F.md5("text")).alias("link"), F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part"),
    ), "shard_rows")
    units = stored(rows.groupBy("link", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")),
                   "shard_parts")
    links = stored(units.groupBy("link").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("parts")),
                   "shard_links")
    capacity = (links.agg(F.sum("bytes")).first()[0] or 0) / shards
    large = F.col("bytes") > F.lit(capacity * LARGE)
    found = [(bytes(r["link"]), int(r["bytes"]), r["parts"]) for r in  # fewer than shards / LARGE
             links.where(large).select("link", "bytes", "parts").collect()]
    homes = docs.sparkSession.createDataFrame(homes_of_large(found, shards, capacity),
                                              "link binary, homes array<int>, ends array<double>")
    together = stored(units.join(F.broadcast(homes), "link"), "shard_linked")
    start = running_total(together, "link", "bytes", ["link", "part"], "start")
    passed = F.size(F.filter("ends", lambda e: e <= F.col("start") + F.col("bytes") / 2))
    home = F.element_at("homes", F.least(passed + 1, F.size("homes")))
    placed = gather_links(stored(start.select("link", "part", "bytes", home.alias("shard")), "shard_start"),
                          shards, capacity)

    loads = _loads(placed, shards)
    room = [max(0.0, capacity - x) for x in loads]
    apart = stored(units.join(links.where(~large & (F.col("parts") > 1)).select("link"), "link", "left_semi"), "shard_groups")
    share = (apart.agg(F.sum("bytes")).first()[0] or 0) / (sum(room) or 1)
    filled = gather_groups(apart, [x * share for x in room])

    small = stored(links.where(~large).join(filled, "link", "left_anti").withColumn(
        "class", F.floor(F.log2(F.col("bytes").cast("double")) / F.lit(CLASS_BITS))), "shard_small")
    small = stored(running_total(small, "class", "bytes", ["link"], "start"), "shard_queue")
    sums = {r["class"]: int(r["bytes"]) for r in  # a few classes, by the logarithm of the size
            small.groupBy("class").agg(F.sum("bytes").alias("bytes")).collect()}
    for size_class in sorted(sums, reverse=True):
        room = [max(0.0, capacity - x) for x in map(sum, zip(loads, _loads(filled, shards)))]
        scale = sums[size_class] / (sum(room) or 1)
        ends = [sum(room[:k + 1]) * scale for k in range(shards)]
        filled = filled.unionByName(small.where(F.col("class") == F.lit(size_class)).select(
            "link", "bytes", interval(F.col("start") + F.col("bytes") / 2, ends).alias("shard")))
    whole = units.select("link", "part").join(filled.select("link", "shard"), "link")
    placed = stored(placed.select("link", "part", "shard").unionByName(whole), "shard_placed")
    rows = stored(rows.join(placed, ["link", "part"]).withColumn("one", F.lit(1)), "shard_documents")
    slots = running_total(rows, "shard", "one", ["id", "text_crc32"], "slot")
    return slots.select(F.col("id").alias(id), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def even_shards(spark, folder: str) -> DataFrame:
    """The ``documents`` table in 16 shards of near equal bytes, equal texts together."""
    docs = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
