"""Shards of near-equal bytes by way of fixed virtual slots.

A record's hash puts it into one of some thousands of slots for good. A small map says which shard
holds a slot; only the map is edited to even out shards or to add one, so most records stay where
they are. Maps are stored by version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of each slot, in slot order."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def first_map(shards: int, slots: int = SLOTS) -> SlotMap:
    """Slots dealt out to shards in turn."""
    return SlotMap(0, shards, tuple(slot % shards for slot in range(slots)))


def rebalance(old: SlotMap, loads: list[int], shards: int | None = None) -> SlotMap:
    """The next version of a map, with slots moved from the fullest to the emptiest shard while that
    narrows their gap. ``loads`` has the bytes of each slot; ``shards`` may be another number than before.
    A map that can't be made more even is returned as it is."""
    shards = shards or old.shards
    shard_of = [shard % shards for shard in old.shard_of]  # with fewer shards than before, slots of the last ones move
    slots: list[set[int]] = [set() for _ in range(shards)]
    full = [0] * shards
    for slot, shard in enumerate(shard_of):
        slots[shard].add(slot)
        full[shard] += loads[slot]
    while True:
        most, least = max(range(shards), key=full.__getitem__), min(range(shards), key=full.__getitem__)
        gap = full[most] - full[least]
        fitting = [slot for slot in slots[most] if 0 < loads[slot] < gap]
        if not fitting:
            edited = (shards, tuple(shard_of)) != (old.shards, old.shard_of)
            return SlotMap(old.version + 1, shards, tuple(shard_of)) if edited else old
        slot = min(fitting, key=lambda s: (abs(2 * loads[s] - gap), s))
        slots[most].remove(slot)
        slots[least].add(slot)
        shard_of[slot] = least
        full[most] -= loads[slot]
        full[least] += loads[slot]


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add a version to the maps below ``path``; a version that is there already is an error."""
    spark.range(0, len(slot_map.shard_of), 1, 1).select(
        F.col("id").cast("int").alias("slot"), _of_slot(slot_map.shard_of, F.col("id")).cast("int").alias("shard"),
        F.lit(slot_map.shards).alias("shards")).write.parquet(f"{path}/version={slot_map.version}")


def load_map(spark: SparkSession, path: str, version: int) -> SlotMap:
    """A stored map; it has a row for each slot, whatever the size of the data."""
    rows = spark.read.parquet(f"{path}/version={version}").orderBy("slot").collect()
    return SlotMap(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def latest_map(spark: SparkSession, path: str) -> SlotMap | None:
    """The newest map below ``path`` that was stored whole, or None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS")) or []
    versions = [int(f.getPath().getParent().getName().removeprefix("version=")) for f in done]
    return load_map(spark, path, max(versions)) if versions else None


def with_slot(docs: DataFrame, slots: int = SLOTS, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """``identity``, ``size`` in UTF-8 bytes plus one, ``text_crc32`` and ``virtual_slot`` of each row.
    A null text has no bytes. Rows that share an identity, or have none, are told apart by their text."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(identity, (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32")) \
        .withColumn("virtual_slot", F.pmod(F.xxhash64(identity, "text_crc32"), F.lit(slots)))


def slot_loads(placed: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each slot: two numbers for each slot reach the driver, however many rows there are."""
    loads, rows = [0] * slots, [0] * slots
    for r in placed.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        loads[r["virtual_slot"]], rows[r["virtual_slot"]] = r["size"], r["rows"]
    return loads, rows


def _of_slot(values, slot: Column) -> Column:
    """The entry of a small table; Spark folds the text into one constant array."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), slot.cast("int"))


def place(placed: DataFrame, slot_map: SlotMap, rows: list[int], identity: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, from 0 and without gaps."""
    begins, next_free = [], [0] * slot_map.shards
    for slot, shard in enumerate(slot_map.shard_of):
        begins.append(next_free[shard])
        next_free[shard] += rows[slot]
    order = Window.partitionBy("virtual_slot").orderBy(identity, "text_crc32", "size")
    return placed.withColumn("shard", _of_slot(slot_map.shard_of, F.col("virtual_slot")).cast("int")).withColumn(
        "slot", _of_slot(begins, F.col("virtual_slot")) + F.row_number().over(order) - 1)


def shard_by_bytes(docs: DataFrame, shards: int = 8, slots: int = SLOTS, maps: str | None = None,
                   identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``with_slot`` with ``shard``, ``slot`` and ``map_version``, for shards of near-equal bytes.

    With a folder ``maps``, the newest map stored there is edited, so that rows move between shards only where loads have
    become uneven, and the edited map is stored as the next version. Its number of slots then counts, not ``slots``.
    An empty table gives no rows. Equal rows may swap places when the job is run again, which changes no result.
    """
    spark = docs.sparkSession
    stored = latest_map(spark, maps) if maps else None
    old = stored or first_map(shards, slots)
    placed = with_slot(docs, len(old.shard_of), identity, text)
    loads, rows = slot_loads(placed, len(old.shard_of))
    new = rebalance(old, loads, shards)
    if maps:
        for version in [old, new] if new is not old else [old]:
            if version is not stored:
                save_map(spark, version, maps)
    return place(placed, new, rows, identity).withColumn("map_version", F.lit(new.version))
