"""The fewest address blocks that cover the devices of a group exactly.

Firewall rules take address blocks such as ``10.0.4.0/22`` where they cannot
take names.  Neighbouring addresses form runs, and a run splits into aligned
blocks by arithmetic: at each block size, only the first and the last block that
fits the run can be without a larger one around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import ip_text
from leaselens.operators.groups import live_members

CELL_BITS = 16


def aligned_blocks(numbers: DataFrame, keys: list[str], bits: int) -> DataFrame:
    """keys, first and size: the largest aligned blocks that hold only given ``number`` values.

    ``numbers`` has distinct rows of ``keys`` and ``number``; no block is larger
    than ``2 ** bits``.
    """
    w = Window.partitionBy(*keys).orderBy("number")
    runs = (numbers.withColumn("run", F.col("number") - F.row_number().over(w))
            .groupBy(*keys, "run").agg(F.min("number").alias("a"), F.max("number").alias("b")))
    sizes = F.explode(F.array(*[F.lit(1 << k).cast("long") for k in range(bits + 1)])).alias("size")
    fitting = runs.select(*keys, "a", "b", sizes).select(
        *keys, "size", F.ceil(F.col("a") / F.col("size")).alias("lo"),
        (F.floor((F.col("b") + 1) / F.col("size")) - 1).alias("hi")).where("lo <= hi")
    # an odd first block begins before its parent fits, an even last one ends before it does
    largest = F.col("size") == 1 << bits
    ends = F.array_distinct(F.array_compact(F.array(
        F.when(F.col("lo") % 2 == 1, F.col("lo")), F.when(F.col("hi") % 2 == 0, F.col("hi")))))
    kept = F.when(largest, F.sequence("lo", "hi")).otherwise(ends)
    return fitting.select(*keys, "size", F.explode(kept).alias("at")).select(
        *keys, (F.col("at") * F.col("size")).alias("first"), "size")


def group_address_blocks(members: DataFrame, devices: DataFrame) -> DataFrame:
    """group_uid, block (``address/length``) and addresses of the fewest blocks for each group.

    Every address of a member is in one block, and no other address is.
    Devices without an address count for nothing.  Runs are found within cells
    of 65,536 addresses, so that a group of all devices is not one task's work;
    full cells are merged in the same way afterwards.
    """
    held = live_members(members, devices).where(F.col("ip_num").between(0, (1 << 32) - 1)).select(
        "group_uid", F.shiftright("ip_num", CELL_BITS).alias("cell"), F.col("ip_num").alias("number")).distinct()
    found = aligned_blocks(held, ["group_uid", "cell"], CELL_BITS).drop("cell")
    full = F.col("size") == 1 << CELL_BITS
    cells = found.where(full).select("group_uid", F.shiftright("first", CELL_BITS).alias("number"))
    merged = aligned_blocks(cells, ["group_uid"], 32 - CELL_BITS).select(
        "group_uid", F.shiftleft("first", CELL_BITS).alias("first"), F.shiftleft("size", CELL_BITS).alias("size"))
    length = (F.lit(32) - F.round(F.log2("size"))).cast("int")
    return found.where(~full).union(merged).select(
        "group_uid", F.concat_ws("/", ip_text("first"), length).alias("block"), F.col("size").alias("addresses"))


#: Every block of every size that the group fills, less those inside a larger one.
GROUP_ADDRESS_BLOCKS_SQL = """
WITH held AS (
  SELECT DISTINCT m.group_uid, d.ip_num FROM group_members m JOIN devices d ON d.uid = m.device_uid
  WHERE d.ip_num BETWEEN 0 AND 4294967295
), filled AS (
  SELECT group_uid, k, ip_num >> k AS n FROM held, range(33) r(k)
  GROUP BY ALL HAVING count(*) = 1::BIGINT << k
)
SELECT f.group_uid, concat_ws('.', (n << k) >> 24, ((n << k) >> 16) & 255, ((n << k) >> 8) & 255, (n << k) & 255)
  || '/' || (32 - k) AS block, 1::BIGINT << k AS addresses
FROM filled f WHERE NOT EXISTS (
  FROM filled p WHERE p.group_uid IS NOT DISTINCT FROM f.group_uid AND p.k = f.k + 1 AND p.n = f.n >> 1)
"""
