"""Format conversations as training text with a loss mask, using only Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into one block, and the blocks are rendered with a chat template:

    <|turn|>user<|text|>Hello<|part|>Anyone there?<|end|><|turn|>assistant<|text|>Yes<|end|>

Control tokens inside a text or role are escaped, so they cannot inject a turn and the formatted
text can be parsed back losslessly.
"""

import codecs
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    isnull,
    lag,
    lead,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from graphlift.llm.frames import (
    join_null_safe,
    materialize_lookup_table,
    run_starts,
    let_bind,
)
from graphlift.operators.frames import block_index, filter_join_null_safe

SEGMENT_TURNS = 1024

# Bytes per code point in UTF-32.
_WIDTH = 4


@dataclass(frozen=True)
class Template:
    """A chat template's block markers, plus other control tokens reserved by tokenizers.

    No marker may contain another or overlap with it, and none may start with ``&#;`` or a digit.
    """

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    part: str = "<|part|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def escape(self, text: Column) -> Column:
        """Escape the first character of every control token as ``&#<code>;``."""
        text = regexp_replace(text, "&(?=#[0-9]+;)", _to_character_reference("&"))
        for first_char, suffixes in self._controls().items():
            pattern = f"{re.escape(first_char)}(?={'|'.join(map(re.escape, suffixes))})"
            text = regexp_replace(text, pattern, _to_character_reference(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`, restoring the exact original text."""
        for character in (*self._controls(), "&"):
            text = replace(
                text, lit(_to_character_reference(character)), lit(character)
            )
        return text

    def _controls(self) -> dict[str, list[str]]:
        suffixes_by_first_char: dict[str, list[str]] = {}
        for token in (self.begin, self.body, self.part, self.end, *self.reserved):
            suffixes_by_first_char.setdefault(token[0], []).append(token[1:])
        return suffixes_by_first_char


def get_segment_id(turn: Column | str, segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return the segment ID for a turn number. Null turn numbers go in a final, null segment."""
    return block_index(turn, segment_turns)


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``text`` and ``loss_spans``: the zero-based ``start`` and the
    ``length`` of each ``trained_role`` text, in code points. A new segment starts every
    ``segment_turns`` turn numbers, so very long conversations are spread over many rows and tasks.
    Blocks may span segments; concatenating the segments in order gives the full conversation.

    Null texts and roles become empty strings, and null IDs form a single conversation. Null turn
    numbers sort last. Turns with the same number are all kept, ordered by role and text. Empty
    input gives empty output. Each task holds several copies of its longest segment in memory.
    """
    turn = struct(
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    keys = ["conv_id", "segment"]
    grouped = turns.groupBy(
        "conv_id", get_segment_id("turn", segment_turns).alias("segment")
    )
    merged = grouped.agg(
        _merge_consecutive_turns(sort_array(collect_list(turn))).alias("blocks")
    )
    continuations = materialize_lookup_table(
        _find_segment_continuations(turns, segment_turns)
    )
    if continuations.isEmpty():
        merged = merged.withColumns(dict.fromkeys(("resumes", "goes_on"), lit(False)))
    else:
        merged = join_null_safe(merged, continuations, keys).fillna(
            False, ["resumes", "goes_on"]
        )
    rendered = merged.select(
        *keys, _render_turns("blocks", template, trained_role).alias("pieces")
    )
    turn_texts = transform("pieces", lambda x: concat(x["lead"], x["text"], x["tail"]))
    return rendered.select(
        *keys,
        array_join(turn_texts, "").alias("text"),
        _loss_spans("pieces").alias("loss_spans"),
    )


def parse_turns(text: Column | str, template: Template = Template()) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original turn.

    If a segment is parsed alone, turns that continue the previous segment's block have a null role.
    """

    def parse_block(block: Column) -> Column:
        has_header = block.startswith(template.begin)
        header = substring_index(block, template.body, 1)
        role = when(
            has_header, template.unescape(substr(header, lit(len(template.begin) + 1)))
        )
        continuation = substr(block, lit(len(template.part) + 1))
        body = when(has_header, substring_index(block, template.body, -1)).otherwise(
            continuation
        )
        parts = split(body, re.escape(template.part))
        return zip_with(
            array_repeat(role, size(parts)),
            parts,
            lambda role, part: struct(
                role.alias("role"), template.unescape(part).alias("text")
            ),
        )

    blocks = array_remove(split(text, re.escape(template.end)), "")
    return flatten(transform(blocks, parse_block))


def extract_loss_text(
    text: Column | str, spans: Column | str, template: Template = Template()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # The decoder strips one byte order mark, so prepend one to preserve any in the text.
        span_bytes = substring(
            utf32, _WIDTH * span["start"] + 1, _WIDTH * span["length"]
        )
        return template.unescape(
            decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    # A fixed-width encoding locates each span without scanning the preceding characters.
    span_texts = let_bind(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, partial(extract_span, utf32)),
    )
    return array_join(span_texts, "")


def audit_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format and re-parse conversations, returning counts and checksums to verify the round trip.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over one line per role and
    text), ``loss_chars`` and ``loss_sha256`` (over the loss span text), and ``formatted_chars``.
    Nulls, ties, duplicates and empty input are handled as in :func:`format_conversations`. Hashing
    needs the full conversation in one value, so only multi-segment conversations are reassembled.
    """

    def format_subset(join_type: str) -> DataFrame:
        segments = format_conversations(
            filter_join_null_safe(turns, long_conv_ids, ["conv_id"], join_type),
            template,
        )
        return segments.withColumn(
            "loss", extract_loss_text("text", "loss_spans", template)
        )

    overflow_turns = turns.filter(~get_segment_id("turn").eqNullSafe(0))
    long_conv_ids = materialize_lookup_table(
        overflow_turns.select("conv_id").distinct()
    )
    segment = struct(isnull("segment"), "segment", "text", "loss")
    sorted_segments = sort_array(collect_list(segment))
    concat_exprs = (
        array_join(sorted_segments[name], "").alias(name) for name in ("text", "loss")
    )
    reassembled = format_subset("left_semi").groupBy("conv_id").agg(*concat_exprs)
    conversations = reassembled.union(
        format_subset("left_anti").select(reassembled.columns)
    )
    lines = transform(
        "read", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return conversations.withColumn("read", parse_turns("text", template)).select(
        "conv_id",
        size("read").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _find_segment_continuations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Find segments sharing a block with the previous (``resumes``) or next (``goes_on``) one."""
    sort_key = struct("turn", coalesce("role", lit("")).alias("role"))
    boundary_roles = turns.groupBy(
        "conv_id", get_segment_id("turn", segment_turns).alias("segment")
    ).agg(F.min(sort_key)["role"].alias("first"), F.max(sort_key)["role"].alias("last"))
    segment_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("segment"))
    return boundary_roles.select(
        "conv_id",
        "segment",
        lag("last").over(segment_window).eqNullSafe(col("first")).alias("resumes"),
        lead("first").over(segment_window).eqNullSafe(col("last")).alias("goes_on"),
    ).filter(col("resumes") | col("goes_on"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with one ``role`` and its consecutive ``texts``."""

    def build_blocks(roles: Column, texts: Column, starts: Column) -> Column:
        def build_block(start: Column, block_idx: Column) -> Column:
            stop = coalesce(get(starts, block_idx + 1), size(roles))
            block_texts = F.slice(texts, start + 1, stop - start)
            return struct(get(roles, start).alias("role"), block_texts.alias("texts"))

        return transform(starts, build_block)

    def merge(fields: Column) -> Column:
        return let_bind(
            run_starts(fields["roles"]),
            partial(build_blocks, fields["roles"], fields["texts"]),
        )

    return let_bind(
        struct(turns["role"].alias("roles"), turns["text"].alias("texts")), merge
    )


def _render_turns(blocks_col: str, template: Template, trained_role: str) -> Column:
    """Return one struct per turn with its escaped text, surrounding markup and ``trained`` flag."""

    def render_block(block: Column, block_idx: Column) -> Column:
        needs_header = (block_idx > 0) | ~col("resumes")
        needs_end_marker = (block_idx < size(blocks_col) - 1) | ~col("goes_on")
        last_idx = size(block["texts"]) - 1
        header = concat(
            lit(template.begin), template.escape(block["role"]), lit(template.body)
        )
        return transform(
            block["texts"],
            lambda text, idx: struct(
                when(needs_header & (idx == 0), header)
                .otherwise(template.part)
                .alias("lead"),
                template.escape(text).alias("text"),
                when(needs_end_marker & (idx == last_idx), template.end)
                .otherwise("")
                .alias("tail"),
                (block["role"] == trained_role).alias("trained"),
            ),
        )

    return flatten(transform(blocks_col, render_block))


def _loss_spans(rendered_turns_col: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["lead"])
        length = F.length(turn["text"])
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(turn["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        end = start + length + F.length(turn["tail"])
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate(rendered_turns_col, initial, accumulate_spans)["spans"]
