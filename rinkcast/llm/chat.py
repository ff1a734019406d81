"""Format conversations for fine-tuning and parse them back, using only Spark expressions."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.joins import broadcast_if_few, look_up
from rinkcast.llm.arrays import let, prefix_scan
from rinkcast.llm.documents import text_or_empty
from rinkcast.operators.ordered import with_ordered_window_columns

TURNS_PER_PART = 256

# Spark samples keys for range partitioning, so limit the text prefix used as a tie-breaker.
_COMPARED_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, the role, `after_role`, the texts separated by `joiner`, and `end`.

    Inside roles and texts, the opening bracket of these and the `reserved` strings is escaped as a
    character reference, as in `&#60;/s>`. Escaping is lossless and prevents turn injection.
    """

    start: str = "<s>"
    after_role: str = "[TEXT]"
    joiner: str = "[MORE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        # Bracketed strings cannot overlap or form where text meets a marker or character reference.
        is_bracketed = re.compile(r"[<\[][^<>\[\]&]+[>\]]").fullmatch
        if len(set(self.controls)) < len(self.controls) or not all(
            map(is_bracketed, self.controls)
        ):
            raise InputError(
                "control strings must differ and have the form <name> or [name]"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.after_role, self.joiner, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        for literal in ("&#", *self.controls):
            text = F.replace(
                text, F.lit(literal), F.lit(f"&#{ord(literal[0])};{literal[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in "<[&":
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template and return `conv_id`, `part`, `formatted` and `loss_spans`.

    Consecutive turns with the same role merge into one message. The spans (0-based code points, end
    exclusive) cover each full text of the trained role and exclude markers. A conversation of up to
    `turns_per_part` rows, regardless of turn numbering, becomes part 0 and is shuffled once. Longer
    ones are split into parts of that many rows, so no task collects an unbounded conversation. A
    message may continue in the next part; concatenating the parts gives the same text and loss mask
    wherever they were split. A single text is never split, regardless of length.

    Null roles and texts are treated as empty. Rows with equal turn numbers, including duplicates,
    are all kept and ordered by role, text prefix and text digest. Null turn numbers sort last, and
    rows with a null `conv_id` form one conversation. Other columns are ignored. Empty input returns
    no rows.
    """
    if turns_per_part < 1:
        raise InputError("a part needs room for at least one turn")
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _group_turns_by_part(
        turns.select("conv_id", turn.alias("turn")), turns_per_part
    )
    keyed_turns = F.transform(
        "turns", lambda turn: F.struct(_turn_sort_key(turn), turn.alias("turn"))
    )
    pieces = let(
        _merge_turns(F.sort_array(keyed_turns).turn),
        lambda messages: _pieces(messages, template),
    )
    return parts.select(
        "conv_id", "part", F.inline(F.array(let(pieces, _concat_with_loss_spans)))
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a complete conversation into its original, unmerged turns, with `role` and `text`."""

    def parse_message(fields: Column) -> Column:
        return F.transform(
            F.split(fields[1], re.escape(template.joiner)),
            lambda text: F.struct(
                template.unescape(fields[0]).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    message_pattern = f"(?s){re.escape(template.start)}(.*?){re.escape(template.end)}"
    messages = F.regexp_extract_all(formatted, F.lit(message_pattern))
    fields = F.transform(
        messages, lambda body: F.split(body, re.escape(template.after_role))
    )
    return F.flatten(F.transform(fields, parse_message))


def extract_trained_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the texts covered by the loss mask, unescaped and joined without a separator."""
    span_texts = F.transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.end - span.start)
    )
    return F.array_join(
        F.transform(span_texts, lambda text: template.unescape(text)), ""
    )


def audit_formatted(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted parts and return counts and SHA-256 digests per conversation.

    A digest needs the full text in one row, so multi-part conversations are shuffled again and
    reassembled. Single-part conversations skip that shuffle.
    """
    formatted = F.col("formatted")
    part_trained_text = extract_trained_text(formatted, F.col("loss_spans"), template)
    part_struct = F.struct("part", formatted, part_trained_text.alias("trained"))
    n_chars = F.length(formatted).cast("long")
    multi_part_ids = broadcast_if_few(
        parts.where("part <> 0").select("conv_id").distinct()
    )
    single_part = look_up(parts, multi_part_ids, ["conv_id"], "left_anti").select(
        "conv_id", F.array(part_struct).alias("parts"), n_chars.alias("formatted_chars")
    )
    multi_part = look_up(parts, multi_part_ids, ["conv_id"], "left_semi").groupBy(
        "conv_id"
    )
    conversations = single_part.union(
        multi_part.agg(F.sort_array(F.collect_list(part_struct)), F.sum(n_chars))
    )

    parsed_turns = parse_turns(F.array_join("parts.formatted", ""), template)
    turns = F.col("turns")
    trained_text = F.array_join("parts.trained", "")
    newline = F.lit("\n")
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return conversations.withColumn("turns", parsed_turns).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained_text).cast("long").alias("loss_chars"),
        F.sha2(trained_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _group_turns_by_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the unordered `turns`, `role_before` and `role_after` per `conv_id` and `part`."""

    def group_as_single_part(short_df: DataFrame) -> DataFrame:
        grouped = short_df.groupBy("conv_id").agg(F.collect_list("turn").alias("turns"))
        null_roles = (f"string(NULL) AS role_{side}" for side in ("before", "after"))
        return grouped.selectExpr("conv_id", "0L AS part", "turns", *null_roles)

    turn_counts = df.groupBy("conv_id").count()
    multi_part_ids = broadcast_if_few(
        turn_counts.where(F.col("count") > turns_per_part).select("conv_id")
    )
    if multi_part_ids.isEmpty():
        return group_as_single_part(df)
    short_df, long_df = (
        look_up(df, multi_part_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return group_as_single_part(short_df).union(
        _split_into_parts(long_df, turns_per_part)
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts using a distributed running row count.

    Duplicates are collapsed into one row with a count and expanded only in their target parts. A
    row on a part boundary is also sent, with a count of 0, to the adjacent part that needs its role.
    """
    deduplicated = df.groupBy("conv_id", "turn").agg(F.count("*").alias("copies"))
    keyed = deduplicated.withColumn("place", _turn_sort_key(F.col("turn")))
    numbered = with_ordered_window_columns(
        keyed, ["conv_id"], ["place"], totals={"so_far": F.col("copies")}
    )
    part_size = f"{turns_per_part:d}"
    part_ids = F.expr(
        f"sequence((so_far - copies - 1) div {part_size}, so_far div {part_size})"
    )
    copies_in_part = f"least(so_far, (part + 1) * {part_size}) - greatest(so_far - copies, part * {part_size})"
    runs = F.collect_list(
        F.struct("turn", F.expr(copies_in_part).cast("int").alias("copies"))
    )
    turns = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run.turn, run.copies))
    )
    adjacent_rows = {
        "role_before": f"part * {part_size}",
        "role_after": f"(part + 1) * {part_size} + 1",
    }
    adjacent_roles = (
        F.expr(
            f"max(if({row_number} BETWEEN so_far - copies + 1 AND so_far, turn.role, NULL)) {name}"
        )
        for name, row_number in adjacent_rows.items()
    )
    parts = numbered.withColumn("part", F.explode(part_ids)).groupBy("conv_id", "part")
    return parts.agg(turns.alias("turns"), *adjacent_roles).where("size(turns) > 0")


def _turn_sort_key(turn: Column) -> Column:
    """Build the sort key that orders a turn within its conversation."""
    text_key = F.struct(F.left(turn.text, F.lit(_COMPARED_CHARS)), F.md5(turn.text))
    return turn.withField("text", text_key).alias("place")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with a `role` and `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_index = F.size(messages) - 1
        last_message = F.get(messages, last_index)
        extended = last_message.withField(
            "texts", F.array_append(last_message.texts, turn.text)
        )
        new_message = F.struct(
            turn.role.alias("role"), F.array(turn.text).alias("texts")
        )
        return F.when(
            last_message.role == turn.role,
            F.array_append(F.slice(messages, 1, last_index), extended),
        ).otherwise(F.array_append(messages, new_message))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _pieces(messages: Column, template: ChatTemplate) -> Column:
    """Return the markers and escaped texts in order, each flagged if the loss mask covers it."""

    def make_piece(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def render_message(message: Column, index: Column) -> Column:
        continues_previous = (index == 0) & message.role.eqNullSafe(
            F.col("role_before")
        )
        continues_in_next = (index == F.size(messages) - 1) & message.role.eqNullSafe(
            F.col("role_after")
        )
        role = template.escape(message.role)
        header = F.concat(F.lit(template.start), role, F.lit(template.after_role))
        text_pieces = F.transform(
            message.texts,
            lambda text, i: F.array(
                make_piece(
                    F.when((i == 0) & ~continues_previous, header).otherwise(
                        template.joiner
                    )
                ),
                make_piece(
                    template.escape(text), message.role == template.trained_role
                ),
            ),
        )
        end_marker = F.when(continues_in_next, "").otherwise(template.end)
        return F.concat(F.flatten(text_pieces), F.array(make_piece(end_marker)))

    return F.flatten(F.transform(messages, render_message))


def _concat_with_loss_spans(pieces: Column) -> Column:
    def make_loss_span(piece: Column, end: Column) -> Column:
        start = end - F.length(piece.text)
        return F.when(
            piece.is_trained, F.struct(start.alias("start"), end.alias("end"))
        )

    end_offsets = prefix_scan(
        F.transform(pieces, lambda piece: F.length(piece.text)), operator.add
    )
    return F.struct(
        F.array_join(pieces.text, "").alias("formatted"),
        F.array_compact(F.zip_with(pieces, end_offsets, make_loss_span)).alias(
            "loss_spans"
        ),
    )
