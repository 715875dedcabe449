"""Formatting conversations as training text with a loss mask, in built-in expressions only.

Adjacent turns of one role are merged into a block, in which each text keeps its own marker::

    <turn>user<text>Hello.<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Inside roles and texts, a backslash is put after each ``<`` that begins a marker or already stands before a backslash.
No text can therefore forge a turn, and :func:`read_turns` gives back exactly what went in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.running_totals import add_preceding_sum
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.lookup import Lookup

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

MAX_PART_CHARS = 2**20
# Short turns count as longer ones, so that no part holds more turns than this.
MAX_PART_TURNS = 2**10


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_chars: int = MAX_PART_CHARS
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into one row per conversation.

    A conversation of more than ``part_chars`` is divided between turns into rows of about that size, which different
    tasks format, so that no task collects an unbounded group. Nothing is left out.

    Returns ``conv_id``, ``part`` (rising from 0), ``divided``, ``formatted`` and ``loss_spans``: where the texts of
    ``trained_role`` lie in ``formatted``, in code points with exclusive ends.

    A null role or text is empty. A null ``turn`` comes last, and ties go by role and text. Repeated rows are turns
    of their own. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    parts = _assign_parts(
        turns.select("conv_id", turn.alias("turn")), part_chars
    ).groupBy("conv_id", "part", "divided")
    parts = parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = with_columns_evaluated_once(
        parts, blocks=_merge_consecutive_turns(F.col("turns"))
    )
    formatted = F.array_join(F.transform("blocks", _render_block), "").alias(
        "formatted"
    )
    loss_spans = _loss_spans(
        F.col("blocks"), escape_markers(F.lit(trained_role))
    ).alias("loss_spans")
    return parts.select("conv_id", "part", "divided", formatted, loss_spans)


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted conversation, merged turns apart again."""

    def turns_of(fields: Column) -> Column:
        role = unescape(
            F.substring(fields[0], len(OPEN) + 1, F.length(fields[0]))
        ).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    blocks = F.transform(
        F.array_remove(F.split(formatted, CLOSE), ""),
        lambda block: F.split(block, TEXT),
    )
    return F.flatten(F.transform(blocks, turns_of))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return F.array_join(F.transform(texts, unescape), "")


def escape_markers(text: Column) -> Column:
    """A text in which no marker is left."""
    return F.regexp_replace(text, r"<(?=\\|/?turn>|text>)", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    size = F.greatest(
        F.length("turn.role") + F.length("turn.text"),
        F.lit(max(1, part_chars // MAX_PART_TURNS)),
    )
    sizes = turns.groupBy("conv_id").agg(F.sum(size).alias("size"))
    long = Lookup(
        sizes.filter(F.col("size") > part_chars).select("conv_id"), ["conv_id"]
    )
    whole = long.attach(turns, "anti").withColumns(
        {"part": F.lit(0).cast("long"), "divided": F.lit(False)}
    )
    if not long.row_count:
        return whole
    placed = add_preceding_sum(
        long.attach(turns, "semi"), ["conv_id"], [F.col("turn")], size, "offset"
    )
    return whole.union(
        placed.select(
            "conv_id", "turn", F.floor(F.col("offset") / part_chars), F.lit(True)
        )
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Fold sorted turns into blocks of an escaped ``role`` and its adjacent escaped ``texts``."""

    def block(role: Column, texts: Column) -> Column:
        return F.struct(role.alias("role"), texts.alias("texts"))

    def add(blocks: Column, single: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended = block(single.role, F.concat(last.texts, single.texts))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended)
        return F.when(last.role == single.role, merged).otherwise(
            F.array_append(blocks, single)
        )

    singles = F.transform(
        turns,
        lambda turn: block(
            escape_markers(turn.role), F.array(escape_markers(turn.text))
        ),
    )
    return F.aggregate(
        singles,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add,
    )


def _render_block(block: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        block.role,
        F.lit(TEXT),
        F.array_join(block.texts, TEXT),
        F.lit(CLOSE),
    )


def _loss_spans(blocks: Column, trained_role: Column) -> Column:
    def progress(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def pass_block(before: Column, block: Column) -> Column:
        def pass_text(done: Column, text: Column) -> Column:
            start = done.offset + len(TEXT)
            end = start + F.length(text)
            marked = F.array_append(
                done.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            return progress(
                end, F.when(block.role == trained_role, marked).otherwise(done.spans)
            )

        opened = progress(
            before.offset + len(OPEN) + F.length(block.role), before.spans
        )
        return F.aggregate(
            block.texts,
            opened,
            pass_text,
            lambda done: progress(done.offset + len(CLOSE), done.spans),
        )

    nothing = progress(F.lit(0), F.array().cast("array<struct<start: int, end: int>>"))
    return F.aggregate(blocks, nothing, pass_block, lambda done: done.spans)
