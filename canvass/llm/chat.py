r"""Formatting conversations into training windows with a loss mask.

A window holds whole turns and closes before the first one that would pass its
budget. The running sum of turn lengths parts long conversations into stretches,
so none has to be walked from its start in one task. Each later window begins with
the conversation's system turn and the last turns of the window before it, as far as they fit. The loss covers what assistants say, once: turns that are
repeated as history are masked.

A turn is written as ``<|start|>role``, a new line, the text and ``<|end|>``.
Inside roles and texts every ``<|`` gets a backslash, and one more if it has
some already, so no text can forge a marker and reading gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import checkpointed

BUDGET = 2_048
HISTORY = 512
STRETCH = 16
START, END = "<|start|>", "<|end|>"
TURN = re.compile(r"<\|start\|>([^\n]*)\n(.*?)<\|end\|>", re.DOTALL)
WORD = r"[^\x20\x09-\x0D]+"


def escaped(text: Column) -> Column:
    """Text in which no marker can begin."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escaped_role(role: Column) -> Column:
    """A role on one line: backslashes are doubled and line feeds written as letters."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: str) -> str:
    """The role that was escaped."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def with_running_length(turns: DataFrame) -> DataFrame:
    """Add ``place`` (from zero) and ``before`` (length of all earlier turns) within each conversation.

    Turns are sorted over all tasks, so a long conversation spans several; each
    task's sums are shifted by those of the same conversation before it.
    """
    ordered = checkpointed(turns.orderBy("conv", "turn", "role", "text").withColumn("part", F.spark_partition_id())
                           .withColumn("row", F.monotonically_increasing_id()))
    pieces = ordered.groupBy("conv", "part").agg(F.sum("size").alias("sizes"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(F.col("conv").alias("_conv"), F.col("part").alias("_part"),
                           *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("sizes", "rows")])
    inside = Window.partitionBy("conv", "part").orderBy("row")
    counted = ordered.withColumns({
        "before": F.sum("size").over(inside) - F.col("size"), "place": F.row_number().over(inside) - 1})
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return counted.join(pieces, same).select("conv", "role", "text", "size", (F.col("place") + F.col("earlier_rows")).alias("place"),
                                             (F.col("before") + F.col("earlier_sizes")).alias("before"))


def with_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Add the window of every turn (``home``), and whether the next window repeats it (``again``).

    A window closes before the first turn that does not fit. Turns are walked in stretches of some
    budgets, so that a long conversation is spread over many tasks; a window also closes at the end of a stretch.
    """
    kept = F.coalesce("kept", F.lit(0)).cast("long")
    turns = turns.withColumn("stretch", F.floor(F.col("before") / (STRETCH * budget)))
    walked = turns.groupBy("conv", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("place", "before", "size"))).alias("walk"), F.max(kept).alias("own_kept"))
    window = "struct<first:bigint,since:bigint,size:bigint>"

    def opened(t: Column) -> Column:
        return F.struct(t["place"].alias("first"), t["before"].alias("since"), t["size"].alias("size")).cast(window)

    def add(state: Column, t: Column) -> Column:
        last = state["last"]
        most = F.when(last["first"] == 0, F.lit(budget)).otherwise(F.greatest(F.lit(budget - history) - F.col("own_kept"), F.lit(budget // 4)))
        wider = F.struct(last["first"].alias("first"), last["since"].alias("since"), (last["size"] + t["size"]).alias("size")).cast(window)
        fits = last["size"] + t["size"] <= most
        return F.struct(F.when(fits, state["done"]).otherwise(F.concat(state["done"], F.array(last))).alias("done"),
                        F.when(fits, wider).otherwise(opened(t)).alias("last"))

    start = F.struct(F.array().cast(f"array<{window}>").alias("done"), opened(F.get("walk", F.lit(0))).alias("last"))
    windows = F.aggregate(F.slice("walk", 2, F.greatest(F.size("walk") - 1, F.lit(0))), start, add, lambda s: F.concat(s["done"], F.array(s["last"])))
    in_order = Window.partitionBy("conv").orderBy("stretch")
    walked = checkpointed(walked.select("conv", "stretch", windows.alias("windows")))
    numbered = walked.select(F.col("conv").alias("_conv"), F.col("stretch").alias("_stretch"), "windows", F.lead(F.get("windows", F.lit(0))).over(in_order).alias("following"),
                             (F.sum(F.size("windows")).over(in_order) - F.size("windows")).alias("earlier"))

    at = F.size(F.filter("windows", lambda w: w["first"] <= F.col("place")))
    found = turns.join(numbered, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch"))).withColumn("at", at)
    own, following = F.get("windows", F.col("at") - 1), F.coalesce(F.get("windows", F.col("at")), F.col("following"))
    tail = own["since"] + own["size"] - F.col("before")
    left = F.lit(budget) - following["size"] - F.when(kept + following["size"] <= budget, kept).otherwise(0)
    again = (tail <= left) & ((tail <= history) | (tail == F.col("size"))) & ~((F.col("place") == 0) & F.col("kept").isNotNull())
    return found.select(*turns.columns, (F.col("earlier") + F.col("at") - 1).alias("home"), F.coalesce(again, F.lit(False)).alias("again"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows: (conv_id, window, text, n_repeated, loss).

    ``turns`` has the columns conv_id, turn, role and text. Lengths are counted in words.
    ``n_repeated`` turns at the start of a window were seen before;
    ``loss`` lists the spans to learn from, in code points with exclusive end.

    No window is longer than ``budget``, except for a single turn that is too long by itself; turns are never cut.
    The system turn is repeated wherever it fits beside the new turns. So are the last turns of the window before, up to
    ``history`` words, or the last one alone if it is longer and still fits. Null texts and roles are
    empty, null turns come first, turns with the same number are ordered by
    role and text, and repeated rows are repeated turns.
    """
    text = F.coalesce("text", F.lit(""))
    clean = turns.select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                         (F.regexp_count(text, F.lit(WORD)) + 2).cast("long").alias("size"))
    placed = checkpointed(with_running_length(clean))
    system = placed.where("place = 0 and role = 'system'").select(F.col("conv").alias("_conv"), F.col("text").alias("system"), F.col("size").alias("kept"))
    with_kept = placed.join(system.drop("system"), F.col("conv").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    copies = F.array(F.struct(F.col("home").alias("window"), F.lit(False).alias("seen")),
                     F.struct(F.when(F.col("again"), F.col("home") + 1).alias("window"), F.lit(True).alias("seen")))
    dealt = with_windows(with_kept, budget, history).select("conv", "place", "role", "text", "size", F.explode(copies).alias("at")).where("at.window is not null")
    turn = F.struct("place", F.col("at.seen").alias("seen"), "role", "text")
    windows = dealt.groupBy("conv", F.col("at.window").alias("window")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.sum(F.when(~F.col("at.seen"), F.col("size"))).alias("new"))
    windows = windows.join(system, F.col("conv").eqNullSafe(F.col("_conv")), "left")
    fits = F.col("system").isNotNull() & (F.col("kept") + F.col("new") <= budget)
    retained = F.when(fits & (F.get("turns", F.lit(0))["place"] > 0), F.array(F.struct(
        F.lit(0).cast("long").alias("place"), F.lit(True).alias("seen"), F.lit("system").alias("role"), F.col("system").alias("text"))))
    windows = windows.select("conv", "window", F.coalesce(F.concat(retained, "turns"), "turns").alias("turns"))

    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escaped_role(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"),
        (~t["seen"] & (t["role"] == "assistant")).alias("learn")))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["learn"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.withColumn("written", written).select(
        F.col("conv").alias("conv_id"), "window",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["seen"])).alias("n_repeated"),
        F.aggregate("written", none, add, lambda s: s["loss"]).alias("loss"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back, as counts and digests.

    Windows are streamed in order, so only one is held at a time. Turns without an id
    are one conversation. Ids travel as text, since pandas would round long ones beside a null.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, own = None, None
        for batch in batches:
            done = []
            for conv, text, repeated, loss in zip(batch["conv_id"], batch["text"], batch["n_repeated"], batch["loss"]):
                conv = None if pd.isna(conv) else conv
                if state is None or conv != own:
                    done += [_closed(own, state)] if state else []
                    own, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in TURN.findall(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{unescaped_role(role)}\n{unescaped(said)}\n".encode())
                for span in loss:
                    learnt = unescaped(text[span["start"] : span["end"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=names)
        if state:
            yield pd.DataFrame([_closed(own, state)], columns=names)

    kind = windows.schema["conv_id"].dataType.simpleString()
    schema = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in schema.split(", ")]
    named = windows.withColumn("conv_id", F.col("conv_id").cast("string"))
    digests = named.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInPandas(read, schema)
    return digests.withColumn("conv_id", F.col("conv_id").cast(kind))


def _closed(conv: object, state: list) -> tuple:
    return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
