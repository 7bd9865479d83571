"""Mixing sources to target weights with a proportionate-fair schedule.

Time is cut into slots, and each slot takes one block of documents from one
source. A source with share w must have started its i-th block (from zero) no
earlier than slot floor(i / w) and finished it by slot ceil((i + 1) / w).
Serving the open block with the earliest deadline keeps every source less than
one block away from its share at every slot.

The schedule depends on the shares alone and repeats, so it is made once for
one period and joined to the numbered blocks. No task sees all documents.
Sources too small for slots of their own share those of one common source, so
the schedule stays short however many sources there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.order import with_distributed_place_in_group
from canvass.session import checkpointed

PERIOD = 1_000
BLOCK_DOCS = 16
SLOTS_PER_SHARE = 10
SHARED = -1


def slots_per_period(weights: Mapping[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Whole slots for every source, at least one each, by largest remainder.

    Sources with weight zero or less have no slot. With more sources than
    slots the period grows to one slot per source.
    """
    wanted = {s: float(w) for s, w in weights.items() if w > 0}
    total, period = sum(wanted.values()), max(period, len(wanted))
    spare = period - len(wanted)
    exact = {s: max(w / total * period - 1, 0.0) for s, w in wanted.items()}
    scale = spare / (sum(exact.values()) or 1.0)
    slots = {s: 1 + int(x * scale) for s, x in exact.items()}
    by_rest = sorted(slots, key=lambda s: (slots[s] - 1 - exact[s] * scale, str(s)))
    for s in by_rest[: period - sum(slots.values())]:
        slots[s] += 1
    return slots


def fair_schedule(slots: Mapping[str | None, int]) -> list[str | None]:
    """The source of every slot of one period: of the released blocks, the earliest deadline first."""
    period = sum(slots.values())
    names = sorted(slots, key=str)
    waiting = [(0, i, 0) for i in range(len(names))]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // slots[names[i]]), i, block))
        _, i, block = heapq.heappop(ready)
        order.append(names[i])
        if block + 1 < slots[names[i]]:
            heapq.heappush(waiting, ((block + 1) * period // slots[names[i]], i, block + 1))
    return order


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) in proportion to a power of each source's size.

    Powers below one give small sources more than their share of the documents.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count("*").alias("n"))
    return checkpointed(sizes.select("source", F.pow("n", F.lit(power)).alias("weight")))


def with_shared_place(docs: DataFrame, weights: DataFrame, source_col: str) -> DataFrame:
    """Replace ``_place``, the place within the source, by one in a common order of all weighted sources.

    A source with weight w has its i-th document due at (i + p) / w, where the phase p
    depends on its name, so that sources of equal weight do not all begin at once. Documents of sources without a weight have a null place.
    """
    named = weights.select(F.col("source").alias("_name"), F.col("weight").alias("_weight"))
    phase = F.pmod(F.xxhash64("_name"), F.lit(1_000_003)) / 1_000_003
    due = docs.join(named, F.col(source_col).cast("string").eqNullSafe(F.col("_name")), "left").withColumn(
        "_due", (F.col("_place") - 1 + phase) / F.col("_weight")).withColumnRenamed("_place", "_own").withColumn("_given", F.col("_weight").isNotNull())
    placed = with_distributed_place_in_group(due, "_given", [F.col("_due"), F.col("_name"), F.col("_own")], "_place")
    return placed.withColumn("_place", F.when(F.col("_given"), F.col("_place"))).drop("_name", "_weight", "_due", "_own", "_given")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | DataFrame, id_col: str = "doc_id", source_col: str = "source",
                block_docs: int = BLOCK_DOCS, period: int = PERIOD) -> DataFrame:
    """Add the place of every document in the mix: ``slot`` and ``place_in_block``.

    Sorting by both gives the training order. ``weights`` are a mapping or a table (source, weight) of any length.
    Sources with a share of at least one in ``period`` have slots of their own; all smaller ones together
    are scheduled like one source and take turns within it by their weights. Within a source, documents are
    shuffled by the hash of their id. A source that runs out leaves its later
    slots empty, and the others keep their mutual proportions. No document is
    dropped: sources without a positive weight have a null slot. A null source
    is a source of its own, repeated rows have places of their own, and an
    empty table stays empty. All columns of ``docs`` are kept, apart from
    columns with the two new names, which are replaced.
    """
    docs, spark = docs.drop("slot", "place_in_block"), docs.sparkSession
    # Rows travel as one column, so that no column added on the way clashes with their own.
    docs = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"))
    id_col, source_col = "_id", "_source"
    if isinstance(weights, Mapping):
        weights = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    weights = weights.where("weight > 0")
    total, n_sources = weights.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.count("*")).first()
    large = F.col("weight") * period >= total
    own = [tuple(r) for r in weights.where(large).select("source", "weight").collect()]
    lines = dict(enumerate(w for _, w in own))
    if n_sources > len(own):
        lines[SHARED] = weights.where(~large).agg(F.sum("weight")).first()[0]
    slots = slots_per_period(lines, period * SLOTS_PER_SHARE)
    turns = dict.fromkeys(slots, 0)
    rows = []
    for slot, line in enumerate(fair_schedule(slots)):
        rows.append((line, turns[line], slot))
        turns[line] += 1
    schedule = spark.createDataFrame(rows, "_at long, _turn long, _slot long")
    shares = spark.createDataFrame([(s, i, slots[i]) for i, (s, _) in enumerate(own)], "_name string, _line long, _share long")

    placed = with_distributed_place_in_group(docs, source_col, [F.xxhash64(id_col), F.col(id_col)], "_place")
    placed = placed.join(F.broadcast(shares), F.col(source_col).cast("string").eqNullSafe(F.col("_name")), "left").drop("_name")
    if SHARED in lines:
        small = with_shared_place(placed.where("_line is null").drop("_line", "_share"), weights.where(~large), source_col)
        small = small.withColumns({"_line": F.when(F.col("_place").isNotNull(), F.lit(SHARED)).cast("long"), "_share": F.lit(slots[SHARED]).cast("long")})
        placed = placed.where("_line is not null").unionByName(small)
    block = F.floor((F.col("_place") - 1) / block_docs)
    turn = (F.col("_line") == F.col("_at")) & (block % F.col("_share") == F.col("_turn"))
    slot = F.floor(block / F.col("_share")) * F.lit(len(rows)) + F.col("_slot")
    return placed.join(F.broadcast(schedule), turn, "left").select(
        "row.*", slot.alias("slot"), ((F.col("_place") - 1) % block_docs).alias("place_in_block"))
