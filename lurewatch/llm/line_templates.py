"""Drop lines whose template recurs across documents, such as footers, banners and log lines.

Based on He, Zhu, Zheng and Lyu, "Drain: an online log parsing approach with fixed depth tree"
(2017). Each line is assigned to a leaf by its token count and leading tokens. Within a leaf, fields
that differ between similar lines become wildcards. Those fields are chosen from counts aggregated
over the whole leaf rather than line by line, so the result is independent of line order and no
leaf has to fit in a single task.
"""

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lurewatch.functions.terms import contains_any
from lurewatch.llm.documents import select_key_and_text, join_document_results
from lurewatch.llm.simhash import HAMMING_RADIUS, SHINGLE_WORDS, compute_fingerprints
from lurewatch.llm.workers import map_texts
from lurewatch.operators.frames import with_columns_once, repartition_if_small
from lurewatch.operators.joins import lookup, prefilter, sparse_left_join
from lurewatch.sources.scratch import materialize, materialize_result

WILDCARD = "<*>"

_WHITESPACE_CHARS = " \t\r\f\v"
_IRREGULAR_WHITESPACE = ("  ", *_WHITESPACE_CHARS[1:])

# Characters marking a token as a number, date, address or URL, treated as variable in any position.
_VARIABLE_CHAR = "[0-9@/]"
_VARIABLE_TOKEN = rf"(?<!\S)[^\s0-9@/]*+{_VARIABLE_CHAR}\S*+"
_CONSTANT_TOKEN = r"(?<!\S)[^\s0-9@/]++(?!\S)"


@dataclass(frozen=True)
class TemplateRule:
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    Lines share a template only if they have the same token count, the same `depth` leading tokens,
    and equal values in at least a `similarity` fraction of their fields. Each token is one field,
    regardless of line length. Tokens containing a digit, @ or / are masked and compare as equal. A
    template needs at least one constant token, so all-numeric lines match only if their numbers are
    identical.

    A template is boilerplate if it appears in at least `min_documents` distinct texts, so exact
    duplicates count once. With `keep_first`, the document with the smallest `doc_id` keeps its
    matching lines, so a cluster of near duplicates does not lose its content entirely.

    A line with a letter and at least `long_tokens` tokens is unlikely to repeat by chance, so it
    also forms a template without wildcards. If it appears in two or more distinct texts, it is kept
    only in the text with the smallest `doc_id`. With `spare_near_copies`, near duplicates of that
    text keep it too, so they are not reduced to stubs. A text is a near duplicate if it matches by
    SimHash or if the shared lines make up more than half of both texts.
    """

    min_documents: int = 10
    depth: int = 2
    similarity: float = 0.7
    keep_first: bool = False
    long_tokens: int = 6
    spare_near_copies: bool = False

    def __post_init__(self):
        if self.min_documents < 2 or self.depth < 0:
            raise ValueError("A template needs two documents and a depth of at least 0")
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity lies above 0 and is at most 1")


def strip_templates(docs: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return `doc_id`, the cleaned `text`, `n_lines` and `n_dropped` for each input row.

    Texts are split on line feeds. Blank lines are always kept, and a null text stays null with zero
    lines. Each row is processed using its own text, even if its id is null or duplicated. Empty
    input returns no rows.
    """
    return _strip_template_lines(docs.select("doc_id", "text"), rule).select(
        "row.doc_id", "text", "n_lines", "n_dropped"
    )


def drop_template_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Clean `text` as in `strip_templates`, preserving all input columns.

    A document is dropped if lines were removed from it and only whitespace remains.
    """
    should_keep = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    cleaned = with_columns_once(
        _strip_template_lines(docs, rule), text=col("text")
    ).filter(should_keep)
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _strip_template_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    lines_to_drop = materialize_result(
        docs.sparkSession, lambda: _find_lines_to_drop(docs, rule), "dropped"
    )
    joined = join_document_results(docs, lines_to_drop, "left").withColumn(
        "lines", split("row.text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return joined.select(
        "row",
        when(isnull("dropped"), col("row.text")).otherwise(cleaned_text).alias("text"),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
    )


def _find_lines_to_drop(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the line numbers to remove (`dropped`) for each affected `document`."""
    occurrences = materialize_result(
        docs.sparkSession,
        lambda: _find_shared_template_lines(docs, rule),
        "template-uses",
    )
    sort_key = struct(isnull("first_id"), "first_id", "text_hash")
    counts = (
        occurrences.groupBy("template", "document.text_hash")
        .agg(F.min("document.doc_id").alias("first_id"))
        .groupBy("template")
        .agg(count("*").alias("n_texts"), F.min(sort_key).alias("first"))
        .filter("n_texts > 1")
    )
    lines_with_counts = lookup(
        occurrences, materialize(counts, "template-counts"), ["template"]
    )
    is_boilerplate = col("n_texts") >= rule.min_documents
    boilerplate = lines_with_counts.filter(is_boilerplate)
    if rule.keep_first:
        boilerplate = boilerplate.filter(
            "(document.doc_id = first.first_id) IS NOT TRUE"
        )
    is_duplicate = expr("verbatim AND document.text_hash != first.text_hash")
    duplicate_lines = lines_with_counts.filter(is_duplicate & ~is_boilerplate)
    if rule.spare_near_copies:
        duplicate_lines = _exclude_near_duplicates(
            docs, materialize(duplicate_lines, "quoted-lines")
        )
    lines_to_drop = boilerplate.select("document", "number").union(
        duplicate_lines.select("document", "number")
    )
    return lines_to_drop.groupBy("document").agg(collect_set("number").alias("dropped"))


def _find_shared_template_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return a row per line and `template` for templates that appear in multiple texts.

    The prefilter may let some false positives through. A long line has both a `verbatim` and a
    generalized template, unless the two are identical.
    """
    parsed = _parse_lines(docs, rule)
    lines = materialize(parsed.drop("masked"), "lines")
    generalized = materialize(_generalize_templates(parsed, lines, rule), "templates")
    templates = array_distinct(array(coalesce("general", "shape"), "wording"))
    occurrences = (
        sparse_left_join(lines.drop("leaf"), generalized, "shape")
        .withColumn("template", explode(templates))
        .filter("template IS NOT NULL")
        .selectExpr(
            "document",
            "number",
            "n_bytes",
            "template",
            "template <=> wording AS verbatim",
        )
    )
    is_shared = F.min("document.text_hash") < F.max("document.text_hash")
    shared = (
        occurrences.groupBy("template")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    return prefilter(
        occurrences,
        materialize(shared.select("template"), "shared-templates"),
        "template",
    )


def _exclude_near_duplicates(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    """Exclude lines whose document is a near duplicate of the line's source text (`first`).

    Return the `document` and `number` of the remaining duplicate lines.
    """
    pairs = duplicate_lines.groupBy(
        "document", col("first.text_hash").alias("source")
    ).agg(F.sum("n_bytes").alias("in_common"), collect_list("number").alias("numbers"))
    pairs = pairs.withColumn("copy", col("document.text_hash"))
    candidate_hashes = pairs.select(explode(array("copy", "source")).alias("text_hash"))
    texts = select_key_and_text(docs).select("document.text_hash", "text")
    features = map_texts(
        prefilter(texts, candidate_hashes, "text_hash"),
        lambda batch: (
            batch["text_hash"],
            compute_fingerprints(batch["text"], SHINGLE_WORDS),
            pc.binary_length(batch["text"]),
        ),
        "text_hash long, fingerprint long, n_bytes long",
    )
    features = materialize(features.distinct(), "text-traits")
    for side in ("copy", "source"):
        pairs = lookup(
            pairs, features.toDF(side, f"{side}_bits", f"{side}_bytes"), [side]
        )
    return (
        pairs.filter(
            bit_count(col("copy_bits").bitwiseXOR(col("source_bits"))) > HAMMING_RADIUS
        )
        .filter("2 * in_common <= greatest(copy_bytes, source_bytes)")
        .select("document", explode("numbers").alias("number"))
    )


def _parse_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Parse each non-blank line into its `masked` text and its `leaf` and `shape` hashes.

    Long lines also get `wording`, a hash of the unmasked line.
    """
    line, masked = col("line"), col("masked")
    exploded_lines = posexplode(split("text", "\n")).alias("number", "line")
    lines = repartition_if_small(select_key_and_text(docs)).select(
        "document", exploded_lines
    )
    lines = with_columns_once(lines, line=btrim(line, lit(_WHITESPACE_CHARS))).filter(
        line != ""
    )
    normalized = when(
        contains_any("line", _IRREGULAR_WHITESPACE), regexp_replace(line, r"\s+", " ")
    )
    lines = with_columns_once(lines, line=normalized.otherwise(line))
    should_mask = line.rlike(_VARIABLE_CHAR) & line.rlike(_CONSTANT_TOKEN)
    with_wildcards = when(should_mask, regexp_replace(line, _VARIABLE_TOKEN, WILDCARD))
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    is_long = (col("n_tokens") >= rule.long_tokens) & line.rlike(r"\p{L}")
    return with_columns_once(
        lines, masked=with_wildcards.otherwise(line), n_tokens=n_spaces + 1
    ).select(
        "document",
        "number",
        octet_length(line).alias("n_bytes"),
        "masked",
        xxhash64("n_tokens", substring_index(masked, " ", rule.depth)).alias("leaf"),
        xxhash64(masked).alias("shape"),
        when(is_long, xxhash64(line)).alias("wording"),
    )


def _generalize_templates(
    parsed: DataFrame, lines: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Map each `shape` that shares enough fields with others in its leaf to a `general` template.

    A field's support is the number of shapes in the leaf with the same value at the same position.
    Each shape keeps enough of its highest-support fields to meet the similarity threshold,
    including ties; the rest become wildcards. A shape with too few shared fields, or one that would
    keep only masked fields, remains its own template.

    The materialized `lines` identify the leaves with multiple shapes. Only lines in those leaves
    are split into fields, which are recomputed from the source texts.
    """
    # Skip leaves with too few lines to be boilerplate, or with only one shape to generalize over.
    candidate_leaves = (
        lines.groupBy("leaf")
        .agg(
            count("*").alias("n_lines"),
            (F.min("shape") < F.max("shape")).alias("varies"),
        )
        .filter(col("varies") & (col("n_lines") >= rule.min_documents))
    )
    candidate_leaves = materialize(candidate_leaves.select("leaf"), "leaves")
    fields = transform(split("masked", " "), lambda token: F.hash(token)).alias(
        "fields"
    )
    shapes = (
        prefilter(parsed, candidate_leaves, "leaf")
        .select("leaf", "shape", fields)
        .distinct()
    )
    min_fields = ceil(size("fields") * lit(rule.similarity).cast("decimal(7,6)")).cast(
        "int"
    )
    shape_fields = (
        materialize(shapes, "shapes")
        .select("leaf", "shape", min_fields.alias("needed"), posexplode("fields"))
        .withColumn("is_word", col("col") != F.hash(lit(WILDCARD)))
        .select(
            "shape", "needed", "is_word", xxhash64("leaf", "pos", "col").alias("cell")
        )
    )
    shared_fields = (
        shape_fields.groupBy("cell")
        .agg(count("*").alias("support"))
        .filter("support > 1")
    )
    shared_fields = materialize(shared_fields, "shared-fields")
    ranked = sort_array(collect_list(struct("support", "cell")), asc=False)
    min_support = get("ranked", col("needed") - 1)["support"]
    constants = F.filter("ranked", lambda field: field["support"] >= min_support)[
        "cell"
    ]
    return (
        lookup(prefilter(shape_fields, shared_fields, "cell"), shared_fields, ["cell"])
        .groupBy("shape", "needed")
        .agg(
            ranked.alias("ranked"),
            F.max(expr("IF(is_word, support, 0)")).alias("best_word"),
        )
        .filter((size("ranked") >= col("needed")) & (col("best_word") >= min_support))
        .select("shape", xxhash64(sort_array(constants)).alias("general"))
    )
