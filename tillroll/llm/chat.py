"""Format conversations as training windows with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Where a role or text
holds something that looks like such a mark, a backslash goes behind its ``<``,
so marks and texts can always be told apart and texts read back unchanged.

Conversations are cut at turns by running sums of their tokens: a turn belongs
to the window in which it begins. Every later window repeats the system turn
and the last turns before it, the very last one always, so that an answer never
stands without its question. Only the assistant turns that are new in a window
are under its loss mask, so each is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import encoder, read_ranks
from tillroll.session import stage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARK_TOKENS = 12  # more than the three marks and a role take
WINDOWS = "text string, n_context int, loss_spans array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], n_context: int) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns and the spans of new assistant texts; the first ``n_context`` are repeated."""
    parts, spans, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant" and i >= n_context:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns = (turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _with_start(turns: DataFrame) -> DataFrame:
    """Add ``start`` and ``end``, the tokens of the conversation before each turn and up to its end.

    Rows are dealt out by ranges of conversation and turn, so one endless
    conversation spreads over many tasks: each sums its own rows, and the sums
    of the ranges before it are added from a table with one row per range.
    """
    order = ["conv_id", "turn", "role", "text"]
    parts = turns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = stage(turns.repartitionByRange(int(parts), *order).withColumn("part", F.spark_partition_id()), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (dealt.groupBy("conv_id", "part").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
            .select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
                    F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_tokens"),
                    F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows")))
    own = Window.partitionBy("conv_id", "part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn("start", F.sum("tokens").over(own) - F.col("tokens")).withColumn("place", F.count("*").over(own))
    return (summed.join(sums, summed.conv_id.eqNullSafe(sums._conv) & (summed.part == sums._part))
            .select("conv_id", "role", "text", (F.col("start") + F.col("_tokens")).alias("start"),
                    (F.col("start") + F.col("_tokens") + F.col("tokens")).alias("end"), (F.col("place") + F.col("_rows")).alias("place")))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, ranks_path: str | None = None) -> DataFrame:
    """Format conversations, rows of ``conv_id``, ``turn``, ``role`` and ``text``, as training windows.

    Returns ``conv_id``, ``window`` (rising), ``text``, ``n_context`` (the turns
    at the start that are repeated) and ``loss_spans`` (start and end characters
    of the texts to learn, still escaped). New turns begin within ``budget // 2``
    tokens. Turns that begin within ``history`` tokens before are repeated, and so
    is the turn right before the first new one, however long. A turn is never cut:
    a window keeps to ``budget`` unless the system turn, that turn and its own
    last turn fill the rest, and longer turns make it longer.

    Null roles and texts are empty. Turns of equal number are ordered by role
    and text, nulls first. Rows without a conversation form one. Other columns
    are passed over.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind, number = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_to_numpy
        for batch in batches:
            tokens = [len(encode(text, allowed_special="all")) + MARK_TOKENS for text in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(tokens, pa.int64())], [*batch.schema.names, "tokens"])

    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # stored, as dealing rows into ranges reads them twice
    placed = _with_start(stage(plain.mapInArrow(counted, f"conv_id {kind}, turn {number}, role string, text string, tokens long"), "turn-tokens"))
    stride = budget // 2
    window = F.floor(F.col("start") / stride)
    window_of_next = F.floor(F.col("end") / stride)
    repeated = F.when((window + 1) * stride - F.col("start") <= history, window + 1)
    windows = F.array_distinct(F.array_compact(F.array(window, window_of_next, repeated)))
    shown = (placed.select("conv_id", "place", "role", "text", F.posexplode(windows).alias("again", "window"))
             .withColumn("again", F.least("again", F.lit(1))))
    grouped = (shown.groupBy("conv_id", "window")
               .agg(F.array_sort(F.collect_list(F.struct("place", "again", "role", "text"))).alias("turns"))
               .where(F.exists("turns", lambda t: t["again"] == 0)))
    system = (placed.where("role = 'system'").groupBy(F.col("conv_id").alias("_conv"))
              .agg(F.min(F.struct("place", F.lit(1).alias("again"), "role", "text")).alias("system")))
    joined = grouped.join(system, grouped.conv_id.eqNullSafe(system._conv), "left").select("conv_id", "window", "turns", "system")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for listed, first in zip(batch.column("turns").to_pylist(), batch.column("system").to_pylist()):
                if first and all(t["place"] != first["place"] for t in listed):
                    listed = [first, *listed]
                n_context = sum(t["again"] for t in listed)
                text, spans = format_turns([(t["role"], t["text"]) for t in listed], n_context)
                made.append({"text": text, "n_context": n_context, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            rows = pa.array(made, FORMATTED)
            yield pa.record_batch([*batch.columns[:2], *rows.flatten()], ["conv_id", "window", *FORMATTED.names])

    return joined.mapInArrow(formatted, f"conv_id {kind}, window long, {WINDOWS}")


def digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: what each conversation says and what of it is learned.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` (of the text
    under the loss masks) and ``formatted_chars``. Windows stream past in order,
    so a conversation of any length takes the memory of one window.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or current["conv_id"] != row["conv_id"]:
                    if current:
                        done.append(_closed(current))
                    current = {"conv_id": row["conv_id"], "turns": hashlib.sha256(), "loss": hashlib.sha256(),
                               "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                new = read_turns(row["text"])[row["n_context"]:]
                learned = "".join(unescape(row["text"][s["start"]:s["end"]]) for s in row["loss_spans"])
                current["turns"].update("".join(f"{role}\n{text}\n" for role, text in new).encode())
                current["loss"].update(learned.encode())
                current["n_turns"] += len(new)
                current["loss_chars"] += len(learned)
                current["formatted_chars"] += len(row["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, _digest_schema(batch.schema.field("conv_id").type))
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([_closed(current)], _digest_schema(batch.schema.field("conv_id").type))

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                    "formatted_chars long")


FORMATTED = pa.struct([("text", pa.string()), ("n_context", pa.int32()),
                       ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _digest_schema(conv_id: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", conv_id), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _closed(seen: dict) -> dict:
    return {**seen, "turns_sha256": seen["turns"].hexdigest(), "loss_sha256": seen["loss"].hexdigest()}
