"""Consistent sharding with a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table. Shards
take turns to claim their next free slot until none is left. Every shard ends up with
the same number of slots, give or take one, and adding or removing a shard moves few of
them. A row finds its shard by one look into the table, which is broadcast: its size is
a parameter and does not depend on the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (position in ``shards``) that owns each slot. ``slots`` must be prime and above 2."""
    if not shards or len(shards) > slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("there must be at least one shard, and a prime number of slots not below the number of shards")
    preference = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        preference.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1])
    owner, free = [-1] * slots, slots
    while True:
        for shard, place in enumerate(preference):
            while owner[place[0]] >= 0:
                place[0] = (place[0] + place[1]) % slots
            owner[place[0]] = shard
            free -= 1
            if not free:
                return owner


def table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` (the shard's name) for every slot."""
    owners = F.posexplode(F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ","))
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(owners.alias("slot", "_owner")).select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))


def assign(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of the same names are replaced.

    Rows with equal keys share a shard, rows with a null key too. Use a key with many values,
    such as a document id, to get even shards.
    """
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table(rows.sparkSession, shards, slots)), "slot").select(*keyed.columns, "shard")


def write_shards(assigned: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each with up to ``files_per_shard`` files of similar size."""
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard))
    assigned.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that ``write_shards`` has written, with the columns and types of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(schema.names)
