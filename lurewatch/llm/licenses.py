"""Detect license notices in documents using an exact set-similarity join against templates.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
Words are ordered by corpus frequency, rarest first. A text block that meets a template's threshold
must contain a word from the template's prefix in that order, so blocks are built only around those
rare words. Length and positional filters prune the candidate pairs, and the exact overlap is
computed for the rest. Only built-in Spark functions are used.
"""

import re
from collections.abc import Collection, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from lurewatch.llm.documents import (
    ascii_lower,
    select_key_and_text,
    join_document_results,
)
from lurewatch.llm.license_templates import STANDARD_TEMPLATES, Template
from lurewatch.operators.frames import with_columns_once, repartition_if_small
from lurewatch.operators.joins import lookup
from lurewatch.sources.scratch import materialize

# Limit on total words across templates. All broadcast data derives from them, so this bounds it.
MAX_TEMPLATE_WORDS = 1_000_000

# Blocks start every `stride` words and span two strides. A template's stride is the smallest power
# of two >= max(MIN_STRIDE, template length), so the whole template always fits within one block.
MIN_STRIDE = 8

# A word is a run of digits, lowercase letters and non-ASCII characters.
_WORD = r"[0-9a-z\x{80}-\x{10ffff}]++"
_TEMPLATE_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Long texts are searched in chunks of this many words to limit row size.
_STRETCH_WORDS = 1024

_BLOCK_KEY_COLUMNS = ["document", "stride", "block"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `mentions`, `notices`, `labels` and `score` for each input row.

    `mentions` lists the zero-based start position (`word`) and `label` of each verbatim match.
    `notices` lists the `first_word`, `last_word`, `label` and `containment` of each block matching
    a non-verbatim template. Within a family, a match is suppressed by a better one in the same or
    an adjacent block. `labels` holds the sorted labels of both lists. `score` is the highest
    containment, or 0 if nothing matches.

    Only A to Z are lowercased, and any non-alphanumeric ASCII character ends a word, so notices
    match across line breaks and comment markers. Null or empty texts have no words and no matches.
    Each row is scanned using its full text, regardless of its id or other columns. Empty input
    returns no rows.
    """
    anchor_blocks, matches = _join_blocks_to_templates(docs, templates)
    word_counts = anchor_blocks.filter("opens_text").select("document", "n_words")
    return lookup(
        word_counts, _aggregate_matches(matches), ["document"], "left"
    ).select(
        "document.doc_id",
        col("n_words").cast("long"),
        *(
            coalesce(name, array()).alias(name)
            for name in ("mentions", "notices", "labels")
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


def drop_by_license(
    docs: DataFrame,
    denylist: Collection[str],
    templates: Sequence[Template] = STANDARD_TEMPLATES,
) -> DataFrame:
    """Drop rows that `scan_licenses` tags with any label in `denylist`, preserving all columns.

    One denied label is enough, regardless of other labels. Unlabelled texts are kept, including
    null and empty ones, and duplicate rows are kept or dropped together. A label that no template
    defines raises ValueError, so a typo cannot let documents through. Texts without a match are
    not shuffled.
    """
    if unknown := set(denylist) - {template.label for template in templates}:
        raise ValueError(f"No template has the label {', '.join(sorted(unknown))}")
    _, matches = _join_blocks_to_templates(docs, templates)
    is_denied = exists("labels", lambda label: label.isin(*denylist))
    denied_docs = materialize(
        _aggregate_matches(matches).filter(is_denied).select("document"), "refused"
    )
    return join_document_results(docs, denied_docs, "left_anti").select("row.*")


def find_matching_blocks(
    docs: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES
) -> DataFrame:
    """Return all block-template pairs that meet the threshold, before `scan_licenses` aggregation.

    Each row has `doc_id`, the `template` index and its `label`, the block's `first_word` and
    `last_word`, the `shared` word count and the `containment`. Duplicate input rows count once.
    """
    _, matches = _join_blocks_to_templates(docs, templates)
    output_columns = (
        "template",
        "label",
        "first_word",
        "last_word",
        "shared",
        "containment",
    )
    return matches.select("document.doc_id", *output_columns)


def _join_blocks_to_templates(
    docs: DataFrame, templates: Sequence[Template]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized `_extract_anchor_blocks` output and verified block-template pairs."""
    template_table = _build_template_table(docs.sparkSession, templates)
    text = ascii_lower(coalesce("text", lit("")))
    texts = with_columns_once(
        repartition_if_small(select_key_and_text(docs)),
        words=regexp_extract_all(text, lit(_WORD), 0),
    )
    ranks = materialize(_rank_words_by_frequency(texts, template_table), "word-order")
    ranked_templates = materialize(_add_word_ranks(template_table, ranks), "templates")
    prefix = F.slice("ranks", 1, F.size("ranks") - col("needed") + 1)
    prefixes = ranked_templates.select(
        "template", "stride", "needed", explode(prefix).alias("rank")
    )
    strides = collect_set("stride").alias("strides")
    anchors = prefixes.join(ranks, "rank").groupBy("word").agg(strides)
    max_stride = max(
        map(_compute_stride, map(_tokenize_template, templates)), default=0
    )
    anchor_blocks = materialize(
        _extract_anchor_blocks(texts, anchors, max_stride), "license-blocks"
    )
    blocks = anchor_blocks.select("document", inline("blocks")).distinct()
    return anchor_blocks, _verify_candidates(
        _find_candidate_pairs(_add_word_ranks(blocks, ranks), prefixes),
        ranked_templates,
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches into `mentions`, `notices`, `labels` and `score` per matched `document`."""
    containment = col("containment")
    is_verbatim = col("verbatim")
    match_score = struct(containment, "shared")
    family_window = (
        Window.partitionBy("document", "family").orderBy("block").rangeBetween(-1, 1)
    )
    mentions = transform("starts", lambda start: struct(start.alias("word"), "label"))
    notice = struct("first_word", "last_word", "label", containment)
    array_aggs = {
        "mentions": flatten(collect_list(mentions)),
        "notices": collect_set(when(~is_verbatim, notice)),
        "labels": collect_set("label"),
    }
    return (
        matches.withColumn(
            "is_best", match_score == F.max(match_score).over(family_window)
        )
        .filter(is_verbatim | col("is_best"))
        .groupBy("document")
        .agg(
            *(sort_array(expr).alias(name) for name, expr in array_aggs.items()),
            F.max(containment).alias("score"),
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a DataFrame of templates with their `words`, `stride` and minimum overlap `needed`."""
    tokenized = list(map(_tokenize_template, templates))
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give templates with a word each, and {MAX_TEMPLATE_WORDS} at most"
        )
    rows = [
        {
            "template": index,
            "label": template.label,
            "family": template.family or f"#{index}",
            "verbatim": template.verbatim,
            "words": words,
            "stride": _compute_stride(words),
            "needed": max(ceil(round(template.threshold * len(set(words)), 9)), 1),
        }
        for index, (template, words) in enumerate(
            zip(templates, tokenized, strict=True)
        )
    ]
    max_stride = F.max("stride").over(Window.partitionBy("family")).cast("int")
    template_table = spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
    return template_table.withColumns(
        {"stride": max_stride, "needed": col("needed").cast("int")}
    )


def _tokenize_template(template: Template) -> list[str]:
    return [
        word.decode() for word in _TEMPLATE_WORD.findall(template.text.encode().lower())
    ]


def _compute_stride(words: list[str]) -> int:
    return max(MIN_STRIDE, 1 << (len(words) - 1).bit_length())


def _rank_words_by_frequency(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign each template `word` a `rank` by corpus frequency, rarest first.

    Words outside the template vocabulary cannot add to the overlap, so comparisons ignore them.
    """
    vocabulary = templates.select(explode("words").alias("word")).distinct()
    occurrences = texts.select(explode("words").alias("word")).join(
        broadcast(vocabulary), "word"
    )
    counts = occurrences.union(vocabulary).groupBy("word").count()
    # This unpartitioned window only processes one row per distinct template word.
    return counts.select(
        "word", row_number().over(Window.orderBy("count", "word")).alias("rank")
    )


def _add_word_ranks(word_sets: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add `ranks`, the sorted global ranks of the distinct `words` in each template or block."""
    return (
        word_sets.withColumn("word", explode(array_distinct("words")))
        .join(broadcast(ranks), "word")
        .groupBy(*word_sets.columns)
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )


def _extract_anchor_blocks(
    texts: DataFrame, anchors: DataFrame, max_stride: int
) -> DataFrame:
    """Extract the `blocks` covering each prefix word occurrence, and an `opens_text` row per text.

    Each chunk includes `2 * max_stride` words of context on either side.
    """
    chunk_start = col("first")
    context_start = greatest(col("first") - max_stride * 2, lit(0))
    chunk_words = F.slice("stretch", chunk_start - context_start + 1, _STRETCH_WORDS)

    def build_covering_blocks(stride: Column) -> Column:
        def build_block(index: Column) -> Column:
            words = F.slice("stretch", index * stride - context_start + 1, stride * 2)
            return struct(
                stride.alias("stride"), index.alias("block"), words.alias("words")
            )

        last_block = floor((chunk_start + col("at")) / stride).cast("int")
        return transform(
            sequence(greatest(last_block - 1, lit(0)), last_block), build_block
        )

    return (
        texts.withColumn("n_words", F.size("words"))
        .withColumn("first", explode(sequence(lit(0), "n_words", lit(_STRETCH_WORDS))))
        .select(
            "document",
            "n_words",
            "first",
            F.slice("words", context_start + 1, _STRETCH_WORDS + max_stride * 4).alias(
                "stretch"
            ),
        )
        .select("*", posexplode_outer(chunk_words).alias("at", "word"))
        .join(broadcast(anchors), "word", "left")
        .withColumn("opens_text", chunk_start + zeroifnull("at") == 0)
        .filter("opens_text OR strides IS NOT NULL")
        .withColumn("blocks", flatten(transform("strides", build_covering_blocks)))
        .select("document", "n_words", "opens_text", "blocks")
    )


def _find_candidate_pairs(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join blocks to templates sharing a prefix word, then apply length and positional filters."""
    size = F.size("ranks")
    min_overlap = col("needed")
    passes_length_filter = size >= min_overlap
    # If this is the first shared word, all other shared words follow it in the block's rank order.
    passes_positional_filter = size - col("position") >= min_overlap
    return (
        blocks.select("*", posexplode("ranks").alias("position", "rank"))
        .join(broadcast(prefixes), ["stride", "rank"])
        .filter(passes_length_filter & passes_positional_filter)
        .select(*_BLOCK_KEY_COLUMNS, "words", "ranks", "template", "rank")
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Deduplicate pairs, verify their exact overlap and find the `starts` of verbatim matches."""
    template_lookup = templates.drop("stride").withColumnsRenamed(
        {"words": "wording", "ranks": "wanted"}
    )
    pairs = candidates.join(broadcast(template_lookup), "template")
    first_word = col("block").cast("long") * col("stride")
    # Blocks overlap, so assign each match to the block whose first half contains its start.
    match_offsets = F.filter(
        sequence(lit(0), col("stride") - 1),
        lambda offset: F.slice("words", offset + 1, F.size("wording"))
        == col("wording"),
    )
    starts = transform(match_offsets, lambda offset: first_word + offset)
    return (
        with_columns_once(pairs, common=array_intersect("ranks", "wanted"))
        .filter(
            (array_min("common") == col("rank")) & (F.size("common") >= col("needed"))
        )
        .select(
            *_BLOCK_KEY_COLUMNS,
            "template",
            "label",
            "family",
            "verbatim",
            first_word.alias("first_word"),
            (first_word + F.size("words") - 1).alias("last_word"),
            F.size("common").alias("shared"),
            (F.size("common") / F.size("wanted")).alias("containment"),
            when(col("verbatim"), starts).alias("starts"),
        )
        .filter("NOT verbatim OR size(starts) > 0")
    )
