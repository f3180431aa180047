"""Cut a table into shards of nearly equal size without splitting groups of equal rows.

Groups are ordered by a hash of their key, which mixes them well. Ranges of the
hash are the atoms: each holds whole groups, and their number is fixed, so their
sizes fit the driver whatever the table holds. A binary search finds the
smallest capacity at which filling the shards greedily, in order, takes all
atoms, and they are cut there. Atoms so large that a cut beside them would leave
a shard far from even are placed first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import keep, number_rows

ATOM_BITS = 16  # 65,536 ranges of the hash


def smallest_capacity(sizes: list[int], loads: list[int]) -> int:
    """The least capacity at which consecutive sizes fit into shards that already hold ``loads``."""
    ends = list(accumulate(sizes, initial=0))

    def fits(capacity: int) -> bool:
        at = 0
        for load in loads:
            at = bisect_right(ends, ends[at] + capacity - load) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max([*loads, -(-(ends[-1] + sum(loads)) // len(loads))]), ends[-1] + max(loads)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cuts(sizes: list[int], loads: list[int]) -> list[int]:
    """Where the run of each shard but the first begins, none above the smallest capacity.

    Within that limit, each cut lies as near as possible to an even share of
    what is left, so that slack is spread over all shards.
    """
    capacity = smallest_capacity(sizes, loads)
    ends = list(accumulate(sizes, initial=0))
    earliest = [len(sizes)]  # begins of the last runs when each is as full as can be
    for load in reversed(loads[1:]):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity + load))
    found, at = [], 0
    for i, load in enumerate(loads[:-1]):
        left = len(loads) - i
        goal = ends[at] + (ends[-1] - ends[at] + sum(loads[i:])) / left - load
        near = bisect_left(ends, goal)
        if near and (near == len(ends) or goal - ends[near - 1] < ends[near] - goal):
            near -= 1
        latest = bisect_right(ends, ends[at] + capacity - load) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        found.append(at)
    return found


def plan(atoms: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards for atoms: large ones first, each where least is, then runs of the others in order.

    An atom is large above a quarter of an even share, so there are fewer than
    four a shard. Returns the shard of each, and the atom at which the run of
    each shard but the first begins.
    """
    share = sum(atoms.values()) / shards
    large = sorted((a for a in atoms if 4 * atoms[a] > share), key=lambda a: (-atoms[a], a))
    loads, own = [0] * shards, {}
    for atom in large:
        own[atom] = min(range(shards), key=loads.__getitem__)
        loads[own[atom]] += atoms[atom]
    order = sorted(a for a in atoms if a not in own)
    end = 1 << ATOM_BITS
    return own, [order[i] if i < len(order) else end for i in cuts([atoms[a] for a in order], loads)]


def assign(rows: DataFrame, key: Column, size: Column, shards: int, order: list[str]) -> DataFrame:
    """``rows`` with a shard from 0 and a slot, its gapless position there from 0.

    Rows of equal ``key`` (a 64-bit hash) share a shard; two keys may. ``order``
    names columns that tell rows apart and fix their slots.
    """
    atom = F.shiftrightunsigned(key, 64 - ATOM_BITS).cast("int")
    rows = keep(rows.withColumn("_atom", atom).withColumn("_size", size), "shard-rows")
    # At most 65,536 rows reach the driver.
    atoms = {r._atom: r.size for r in rows.groupBy("_atom").agg(F.sum("_size").alias("size")).collect()}
    large, begins = plan(atoms, shards)
    cut = F.lit(0)
    for begin in begins:
        cut = cut + (F.col("_atom") >= begin).cast("int")
    own = F.create_map(*(F.lit(x) for pair in large.items() for x in pair))[F.col("_atom")] if large else F.lit(None)
    placed = number_rows(rows.withColumn("shard", F.coalesce(own, cut).cast("int")), ["shard", *order])
    starts = keep(placed, "shard-slots")
    first = starts.groupBy("shard").agg(F.min("position").alias("_first"))  # one row for each shard
    return starts.join(F.broadcast(first), "shard").withColumn("slot", F.col("position") - F.col("_first")).drop(
        "_first", "position", "_atom", "_size"
    )
