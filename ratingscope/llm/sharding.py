"""Placing rows on shards through a permutation-filled lookup table.

Each shard ranks all slots of a prime-sized table in an order of its own: a start and a
step, both drawn from the shard's name. Shards take turns, each claiming the first slot on
its list that is still free, until the table is full. A row's key is hashed to a slot, and
the slot's owner is its shard. Every shard owns nearly the same number of slots, and when
a shard joins or leaves few other slots change hands.

The table's size depends on the number of shards, never on the data, so it is broadcast;
rows are placed in one pass, without a shuffle. Writing them shuffles the rows once, so that
each shard is a few files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents
from ratingscope.session import new_run_dir

TABLE_SLOTS = 65_537
SHARDS = tuple(f"shard-{number:03d}" for number in range(64))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For every slot, the number of its shard in ``shards``."""
    if not _is_prime(slots) or not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("give distinct shard names, at least one, and a prime number of slots no smaller than theirs")
    draws = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(draw[:8], "big") % slots for draw in draws]
    step = [int.from_bytes(draw[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1 for draw in draws]
    owners, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owners[at[shard]] = shard
            free -= 1
    return owners


def slot_table(spark: SparkSession, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``(slot, shard)``, one row per slot."""
    names = F.array(*map(F.lit, shards))
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    listed = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return listed.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place(rows: DataFrame, key: str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with its ``slot`` and ``shard``, which replace columns of those names.

    Equal keys share a shard. Rows without a key are spread by the hash of their other
    columns, so that they don't pile up on one shard. Repeated rows are placed alike, and an
    empty table stays empty.
    """
    kept = [name for name in rows.columns if name not in ("slot", "shard")]
    spread = [F.col(name) for name, kind in rows.select(*kept).dtypes if "map<" not in kind and "variant" not in kind]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*spread)).otherwise(F.xxhash64(key))
    placed = rows.select(*kept, F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(*kept, "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as one folder per shard.

    Tasks keep to the few shards they hold, and a large shard is written by as many tasks as
    its size asks for (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, shards: list[str]) -> DataFrame:
    """Write whole ``documents`` to their shards, by id, and read the shards back."""
    placed = place(documents, "doc_id", shards)
    folder = new_run_dir(documents.sparkSession, "shards")
    write_shards(placed, folder)
    return documents.sparkSession.read.schema(placed.schema).parquet(folder)


def run_shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, as read back from their shards."""
    return shard_documents(read_documents(spark, data_dir), list(SHARDS))
