"""Partition all-pairs comparisons within groups into bounded-size tiles that can be processed independently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from postlens.functions.shapes import alias_columns
from postlens.plans.lookup import Lookup

TILE_COLUMNS = ("low_block", "high_block")


def n_blocks(load: Column, block_load: int) -> Column:
    """Return the number of blocks needed to hold ``load``."""
    return ceil(load / block_load).cast("int")


def assign_block(block_count: Column) -> Column:
    """Hash the row's ``id`` to one of ``block_count`` blocks. The result is deterministic across task retries."""
    return pmod(xxhash64("id"), block_count).cast("int")


def deal_tiles(
    members: DataFrame,
    keys: Sequence[str],
    block_load: int,
    census: DataFrame | None = None,
) -> DataFrame:
    """Replicate members to tiles so that every pair in a group shares a tile, unless both are in the same cluster.

    ``members`` has the columns ``id``, ``load`` and ``kin``. Members with the same non-null ``kin`` are already known
    to be in the same cluster. Each group is hash-partitioned into blocks of about ``block_load``. A tile is a pair of
    blocks, identified by ``TILE_COLUMNS``; ``block`` is the member's own block. Members of the largest cluster
    (*hosts*) get dedicated blocks that are never paired with each other. A huge cluster of duplicates therefore
    costs nothing unless its group has other members (*guests*), in which case each host is replicated once per
    guest block.

    ``census`` is an optional, cheaper DataFrame for sizing groups, with the same keys, ``load`` and ``kin`` values
    as ``members``.
    """
    cluster_loads = (
        (members if census is None else census)
        .groupBy(*keys, "kin")
        .agg(F.sum("load").alias("load"))
    )
    largest_cluster = F.max(when(col("kin").isNotNull(), struct("load", "kin")))
    oversized_groups = (
        cluster_loads.groupBy(*keys)
        .agg(*alias_columns(total=F.sum("load"), hosts=largest_cluster))
        .filter(col("total") > block_load)
    )
    host_load = coalesce("hosts.load", lit(0))
    layout = oversized_groups.select(
        *keys,
        col("hosts.kin").alias("host_kin"),
        n_blocks(host_load, block_load).alias("host_blocks"),
        n_blocks(col("total") - host_load, block_load).alias("guest_blocks"),
    )
    members_with_layout = (
        Lookup.of(layout, keys)
        .attach(members)
        .fillna({"host_blocks": 0, "guest_blocks": 1})
    )
    is_host = col("kin") == col("host_kin")
    n_guest_blocks = col("guest_blocks")
    n_host_blocks = col("host_blocks")
    block = when(is_host, n_guest_blocks + assign_block(n_host_blocks)).otherwise(
        assign_block(n_guest_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_host, n_guest_blocks).otherwise(n_guest_blocks + n_host_blocks) - 1,
    )
    return (
        members_with_layout.filter(n_guest_blocks > 0)
        .select(
            *members.columns,
            block.alias("block"),
            explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("other")
    )
