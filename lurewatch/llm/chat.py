r"""Format conversations of typed content parts for training, and read the result back.

A turn becomes `<turn><role>user</role>...</turn>` and a line feed. Its parts stand inside, one per
line: text as it is, and an image, audio clip or document as a numbered placeholder, `<image 1>`.
Where a text or role could be taken for a marker, a backslash is put after its `<`, also if there
are some already, so that taking one away restores it. Only built-in functions are used.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from lurewatch.operators.joins import sparse_left_join
from lurewatch.operators.ordering import with_position
from lurewatch.sources.scratch import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"

_BEFORE_MARKER_NAME = rf"(?=\\*+/?(?:turn|role|{'|'.join(ATTACHMENT_TYPES)}))"

_TURN_ORDER = ("unnumbered", "turn", "role", "parts")


class PartVisitor(ABC):
    """Builds one column expression from a method for each type of part."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part and an unknown type count as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(coalesce(part["text"], lit(""))))
        )

    @abstractmethod
    def text(self, text: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """What stands for a part in the formatted text. `number` counts the attachments up to it."""

    number: Column

    def text(self, text: Column) -> Column:
        return escape(text)

    def image(self, part: Column) -> Column:
        return format_string("<%s %s>", part["type"], self.number)

    audio = document = image


@dataclass(frozen=True)
class TokenCost(PartVisitor):
    """How many tokens a part expands to in the model's input.

    An image takes one token per patch, or `unsized_image` if its size is missing. A missing length
    of audio or of a document counts as one second or page. Text is estimated from its bytes;
    `token_counts` gives exact numbers for a formatted text.
    """

    patch_pixels: int = 28
    unsized_image: int = 256
    per_second: int = 25
    per_page: int = 768
    bytes_per_token: int = 4
    per_turn: int = 4

    def text(self, text: Column) -> Column:
        return ceil(octet_length(text) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        across, down = (
            ceil(_positive_or_null(part[n]) / self.patch_pixels)
            for n in ("width", "height")
        )
        return coalesce(across * down, lit(self.unsized_image))

    def audio(self, part: Column) -> Column:
        return ceil(
            coalesce(_positive_or_null(part["seconds"]), lit(1)) * self.per_second
        )

    def document(self, part: Column) -> Column:
        return (
            coalesce(_positive_or_null(part["pages"]), lit(1)).cast("long")
            * self.per_page
        )


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the given type. Those of `PART_FIELDS` that are not given are null."""
    values = {"type": lit(kind), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(ddl).alias(name)
            for name, ddl in PART_FIELDS.items()
        )
    )


def add_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns of plain `text` the column `parts`, with that text as the only part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def escape(text: Column) -> Column:
    """Change a text so that it holds no marker or placeholder."""
    return regexp_replace(text, f"<{_BEFORE_MARKER_NAME}", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, rf"<\\{_BEFORE_MARKER_NAME}", "<")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    cost: TokenCost = TokenCost(),
    turns_per_record: int | None = None,
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `parts` into training records.

    A record has `conv_id`, `section`, `n_turns`, `formatted`, `loss_spans`, `attachments` and
    `expanded_tokens`. The loss spans cover the text parts of the trained role. An attachment has
    its placeholder's number and span, its type, URI and tokens. Spans count code points from 0.

    A conversation is one record, with a null `section`, however its turns are numbered. Only if it
    has more rows than a given `turns_per_record` is it cut into sections of that many, numbered
    from 0, so that an endless one is shared by many tasks.

    Every row is a turn, also a repeated one. Tied turns go by role and content, and turns without
    a number come last. A null role or content is empty, and rows without `conv_id` form one
    conversation. An empty table gives no records.
    """
    record = ["conv_id", "section"]
    turns = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    )
    turns = _assign_sections(turns, turns_per_record)
    by_turn = Window.partitionBy(*record).orderBy(*_TURN_ORDER)
    so_far = Window.partitionBy(*record).orderBy("rank", "index")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    part = col("part")
    opens = zeroifnull("index") == 0
    is_attachment = coalesce(part["type"].isin(*ATTACHMENT_TYPES), lit(False))
    heading = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    parts = (
        turns.withColumns(
            {"rank": row_number().over(by_turn), "n_parts": array_size("parts")}
        )
        .select("*", posexplode_outer("parts").alias("index", "part"))
        .withColumn("number", count_if(is_attachment).over(so_far))
        .withColumns(
            {
                "before": when(opens, heading).otherwise("\n"),
                "body": PartRenderer(col("number")).visit(part),
                "after": when(col("index") < col("n_parts") - 1, "").otherwise(
                    TURN_END
                ),
                "tokens": cost.visit(part),
            }
        )
        .withColumns(
            {"piece": concat("before", "body", "after"), "length": length("body")}
        )
        .withColumn("end", F.sum(length("piece")).over(so_far) - length("after"))
        .withColumn("start", col("end") - col("length"))
    )

    def in_order(wanted: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(wanted, struct("start", *fields))))

    is_trained = (col("role") == trained_role) & ~is_attachment
    reference = ("length", "number", "part.type", "part.uri", "tokens")
    return parts.groupBy(*record).agg(
        count_if(opens).alias("n_turns"),
        array_join(in_order(lit(True), "piece")["piece"], "").alias("formatted"),
        in_order(is_trained, "length").alias("loss_spans"),
        in_order(is_attachment, *reference).alias("attachments"),
        (F.sum("tokens") + count_if(opens) * cost.per_turn).alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn of a formatted text. Placeholders stay in the text."""

    def parse(turn: Column) -> Column:
        role = substring_index(substring_index(turn, ROLE_END, 1), TURN_START, -1)
        text = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def _assign_sections(turns: DataFrame, turns_per_record: int | None) -> DataFrame:
    """Add `section`. Only the turns of long conversations are ranked, each by many tasks."""
    whole = lit(None).cast("long")
    if turns_per_record is None:
        return turns.withColumn("section", whole)
    if turns_per_record < 1:
        raise ValueError("A record holds at least one turn")
    # Inside a struct, a null id joins like any other.
    keyed = turns.withColumn("conversation", struct("conv_id"))
    sizes = keyed.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_ones = materialize(
        sizes.filter(col("n_turns") > turns_per_record), "long-chats"
    )
    sized = sparse_left_join(keyed, long_ones, "conversation")
    ranked = with_position(
        sized.filter("n_turns IS NOT NULL"), ["conversation"], _TURN_ORDER
    )
    cut = ranked.select(
        *turns.columns, expr(f"position DIV {turns_per_record} AS section")
    )
    return cut.union(sized.filter("n_turns IS NULL").select(*turns.columns, whole))


def _positive_or_null(size: Column) -> Column:
    """A size, or null if it is not a plausible one."""
    return when((size > 0) & (size < 2**31), size)
