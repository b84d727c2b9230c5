"""New-visitor flag repair: a device is new only on its first-visit day.

Rows of a device are taken in arrival order (then event time, then text).  The
first row fixes the remembered day: its own day when it says "new", else the
day before.  A later "new" flag on another day is corrected to "0".

Everything is computed with aggregations and joins keyed by device.  The first
row per device comes from ``min_by``, which combines partially before the
shuffle, so a device sending a large share of all logs does not gather in one
task; the join back to the rows is split by adaptive skew handling.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

_ORD = "_ord"


def _with_order(valid: DataFrame) -> DataFrame:
    order = F.struct(F.col("arrival_ts").alias("arrival_ts"), F.col("ts").alias("ts"),
                     F.col("value").alias("value"))
    return valid.withColumn(_ORD, order)


def _written_day(is_new: str = "is_new_in", day: str = "day"):
    """Day a fresh state remembers: the row's day for "1", else the day before."""
    return F.when(F.col(is_new) == "1", F.col(day)).otherwise(F.date_sub(F.col(day), 1))


def first_visits(valid: DataFrame) -> DataFrame:
    """Per device: its first row's day, ts and arrival, the remembered first day,
    and its number of valid rows."""
    v = _with_order(valid)
    first = F.min_by(F.struct("day", "is_new_in", "ts", "arrival_ts"), F.col(_ORD))
    agg = v.groupBy("mid").agg(first.alias("_f"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "mid",
        F.when(F.col("_f.is_new_in") == "1", F.col("_f.day"))
         .otherwise(F.date_sub(F.col("_f.day"), 1)).alias("first_day"),
        F.col("_f.ts").alias("first_ts"), F.col("_f.arrival_ts").alias("first_arrival_ts"),
        "rows")


def repair_new_flags(valid: DataFrame, first_days: DataFrame | None = None) -> DataFrame:
    """Add ``is_new_out`` and ``first_day`` to every valid row.

    ``first_days`` (``mid``, ``first_day``) may come from stored stream state;
    by default it is computed from ``valid`` itself.
    """
    firsts = first_days if first_days is not None else first_visits(valid).select("mid", "first_day")
    j = valid.join(firsts, "mid")
    fixed = F.when(F.col("is_new_in") == "1",
                   F.when(F.col("day") == F.col("first_day"), "1").otherwise("0")
                   ).otherwise(F.col("is_new_in"))
    return j.withColumn("is_new_out", fixed)


# Rows of a device that arrive within this span are put in order together.
ARRIVAL_BLOCK_MS = 3_600_000


def with_highest_time(valid: DataFrame, block_ms: int = ARRIVAL_BLOCK_MS) -> DataFrame:
    """Add ``_high``, the latest ``ts`` of the device up to this row, and ``_record``, whether this row set it.

    The running maximum is taken within blocks of arrival time and over the maxima of earlier
    blocks, so a busy device is spread over its blocks.
    """
    rows = valid.withColumn("_block", F.floor(F.unix_millis("arrival_ts") / block_ms))
    tops = rows.groupBy("mid", "_block").agg(F.max("ts").alias("_top"))
    earlier = Window.partitionBy("mid").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("mid", "_block", F.max("_top").over(earlier).alias("_prior"))
    inside = Window.partitionBy("mid", "_block").orderBy("arrival_ts", "ts", "value").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.max("ts").over(inside)).join(tops, ["mid", "_block"])
    before = F.greatest("_before", "_prior")
    return rows.withColumn("_high", F.greatest(before, "ts")).withColumn(
        "_record", before.isNull() | (F.col("ts") > before)).drop("_block", "_before", "_prior")


def next_writes(records: DataFrame, ttl_ms: int) -> DataFrame:
    """``(mid, at, to)``: for every record time, the first one of the device that is ``ttl_ms`` later or more."""
    slot = F.floor(F.col("ts") / ttl_ms)
    # A time moved by ttl_ms lies in the next slot, where it is compared with the records there.
    points = records.select("mid", slot.alias("slot"), F.col("ts").alias("place"), F.col("ts").alias("record"),
                            F.lit(None).cast("long").alias("at")).unionByName(
        records.where(F.col("ts") <= (1 << 63) - 1 - ttl_ms).select(
            "mid", (slot + 1).alias("slot"), (F.col("ts") + ttl_ms).alias("place"), F.lit(None).cast("long").alias("record"),
            F.col("ts").alias("at")))
    from_here = Window.partitionBy("mid", "slot").orderBy(F.desc("place"), F.desc_nulls_last("record")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("mid").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = points.groupBy("mid", "slot").agg(F.min("record").alias("first"))
    slots = slots.select("mid", "slot", F.min("first").over(later).alias("later"))
    found = points.withColumn("near", F.min("record").over(from_here)).where(F.col("at").isNotNull())
    return found.join(slots, ["mid", "slot"]).select("mid", "at", F.coalesce("near", "later").alias("to")).where("to is not null")


def state_writes(records: DataFrame, ttl_ms: int, initial: DataFrame | None = None) -> DataFrame:
    """``(mid, ts)`` of the rows that write a device's state.

    Each write's successor is known from ``next_writes``.  A round joins the writes found so far with
    jumps of that many steps and doubles both, so ``n`` writes of a device take about log2(n) rounds.
    """
    writes = records
    if initial is not None:
        carried = initial.select("mid", F.col("written_ts").alias("_written"))
        writes = records.join(carried, "mid", "left").where(
            F.col("_written").isNull() | (F.col("ts") - F.col("_written") >= ttl_ms))
    writes = writes.groupBy("mid").agg(F.min("ts").alias("ts")).checkpoint()
    jumps, rounds = next_writes(records, ttl_ms).checkpoint(), 0
    while True:
        rounds += 1
        more = writes.join(jumps, (writes["mid"] == jumps["mid"]) & (writes["ts"] == jumps["at"])).select(
            writes["mid"], F.col("to").alias("ts")).checkpoint()
        if more.isEmpty():
            log.info("state writes found in %d rounds", rounds)
            return writes
        writes = writes.unionByName(more)
        onward = jumps.select(F.col("mid").alias("_mid"), F.col("at").alias("_at"), F.col("to").alias("_to"))
        jumps = jumps.join(onward, (F.col("mid") == F.col("_mid")) & (F.col("to") == F.col("_at"))).select(
            "mid", "at", F.col("_to").alias("to")).checkpoint()


def repair_new_flags_ttl(valid: DataFrame, ttl_ms: int, initial: DataFrame | None = None) -> DataFrame:
    """Flag repair where the remembered day expires ``ttl_ms`` of event time after
    it was written.  Adds ``is_new_out``, ``state_day`` and ``written_ts`` (the
    state after each row) to every valid row.

    A state is written only when it is empty, so the writes of a device form a chain: the
    first row, then the first later row whose ``ts`` reaches the last write's ``ts + ttl_ms``,
    and so on.  Every write is later than all rows before it.  So only rows that set a new
    highest time can write, and the write in force at a row is the last one that the
    highest time up to that row has reached.

    ``initial`` (``mid``, ``state_day``, ``written_ts``) is the state each device
    carries in from earlier input, as a stream keeps it between micro-batches.
    """
    if ttl_ms <= 0:
        raise ValueError("ttl_ms must be positive")
    ensure_checkpoint_dir(valid.sparkSession)
    rows = with_highest_time(valid).checkpoint()
    records = rows.where("_record").select("mid", "ts", "day", "is_new_in").checkpoint()
    writes = records.join(state_writes(records.select("mid", "ts"), ttl_ms, initial), ["mid", "ts"])
    until = F.lead("ts").over(Window.partitionBy("mid").orderBy("ts"))
    writes = writes.select("mid", F.col("ts").alias("written_ts"), _written_day().alias("state_day"), until.alias("_until"))
    # Until the next write, the highest time stays within ttl_ms of this one: in its slot or the one after.
    slot = F.floor(F.col("written_ts") / ttl_ms)
    spans = writes.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    spans = spans.select(F.col("mid").alias("_mid"), "_slot", "written_ts", "state_day", "_until")
    found = rows.join(spans, (F.col("mid") == F.col("_mid")) & (F.floor(F.col("_high") / ttl_ms) == F.col("_slot"))
                      & (F.col("written_ts") <= F.col("_high"))
                      & (F.col("_until").isNull() | (F.col("_high") < F.col("_until"))), "left")
    if initial is not None:
        carried = initial.select("mid", F.col("state_day").alias("_day"), F.col("written_ts").alias("_written"))
        found = found.join(carried, "mid", "left").withColumns({
            "state_day": F.coalesce("state_day", "_day"), "written_ts": F.coalesce("written_ts", "_written")})
    fixed = F.when(F.col("is_new_in") == "1", F.when(F.col("state_day") == F.col("day"), "1").otherwise("0")
                   ).otherwise(F.col("is_new_in"))
    return found.select(*[F.col(name) for name in valid.columns], "written_ts", "state_day", fixed.alias("is_new_out"))


def final_states(repaired: DataFrame) -> DataFrame:
    """The state each device holds after its last row: ``(mid, state_day, written_ts)``."""
    last = _with_order(repaired).groupBy("mid").agg(
        F.max_by(F.struct("state_day", "written_ts"), F.col(_ORD)).alias("_s"))
    return last.select("mid", F.col("_s.state_day").alias("state_day"),
                       F.col("_s.written_ts").alias("written_ts"))
