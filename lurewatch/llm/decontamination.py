"""Find benchmark passages in training documents, even where a few words were substituted.

After Ma, Tromp and Li, "PatternHunter" (2002). A spaced seed hashes the words under the `#` of a
mask and ignores those under `-`. The masks are chosen so that, wherever the substitutions fall in
a window, one placement of one mask avoids them all. Equal seeds are therefore a complete list of
candidates, and the words around each are then compared. Only built-in functions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lurewatch.llm.documents import select_key_and_text, join_document_results
from lurewatch.operators.bloom import bloom_filter_rows
from lurewatch.operators.frames import with_columns_once, repartition_if_small
from lurewatch.operators.joins import lookup
from lurewatch.sources.scratch import materialize, materialize_result

# Scripts that put no spaces between words count each character as a word.
_UNSPACED_SCRIPTS = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_WORD = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]])++|[{_UNSPACED_SCRIPTS}]"

# A long text is seeded in overlapping stretches of this many words, so that no row is large.
_STRETCH_WORDS = 512


def _get_hashed_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if `window` aligned words differ in at most `substitutions` places.

    Places beyond the end of either text differ. A benchmark item too short for that must occur
    whole. One of fewer than `min_words` words would be found by chance, so it is passed over and
    listed by `skipped_items`. Case and punctuation are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-###", "###-#--##")
    min_words: int = 5

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "The window holds at most 32 words, and more than are substituted"
            )
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("A mask begins and ends with #")
        placements = [
            {shift + place for place in _get_hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(places.isdisjoint(changed) for places in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {changed}"
                )
        if max(map(len, self.masks)) > self.window:
            raise ValueError("A mask is longer than the window")
        if self.min_words < 1:
            raise ValueError("An item needs at least one word")

    @property
    def reach(self) -> int:
        """How many words before its seed a window can begin."""
        return self.window - min(map(len, self.masks))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per input row: `doc_id`, `contaminated` and `overlaps`.

    `benchmark` has `item_id` and `text`. An overlap names an item, the first and last word of the
    document under a verified seed, counted from 0, and the most words that agree in a window. A
    passage that several items share is put down to each of them.

    Null and empty texts overlap nothing, and nothing overlaps an empty benchmark. Each row is
    judged by its own text, whatever its id. An empty table gives no rows.
    """
    hits, sharers = _find_verified_hits(docs, benchmark, rule)
    folds = {"first_word": F.min, "last_word": F.max, "agreeing_words": F.max}
    extent = [fold(name).alias(name) for name, fold in folds.items()]
    passages = materialize(hits.groupBy("document", "sharers").agg(*extent), "passages")
    overlap = struct("item_id", *folds)
    found = (
        lookup(passages, sharers, ["sharers"])
        .groupBy("document", "item_id")
        .agg(*extent)
        .groupBy("document")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )
    judged = select_key_and_text(docs).drop("text").join(found, "document", "left")
    return judged.select(
        "document.doc_id",
        isnotnull("overlaps").alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Keep the rows, with all their columns, that `contamination_report` calls clean."""

    def find_leaked() -> DataFrame:
        hits, _ = _find_verified_hits(docs, benchmark, rule)
        return hits.select("document").distinct()

    leaked = materialize_result(docs.sparkSession, find_leaked, "leaked")
    return join_document_results(docs, leaked, "left_anti").select("row.*")


def get_skipped_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The `item_id`, `text` and `n_words` of the items that are too short to be searched for."""
    return _count_item_words(benchmark).filter(col("n_words") < rule.min_words)


def _count_item_words(benchmark: DataFrame) -> DataFrame:
    return benchmark.select("item_id", "text", size(_tokenize_text()).alias("n_words"))


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """The seeds of documents that lie in an overlap, and each `item_id` among their `sharers`.

    `sharers` is a hash of the set of items that hold a passage, so it is compared only once.
    """
    items = _count_item_words(benchmark).filter(col("n_words") >= rule.min_words)
    # Items that no mask fits into get a solid one, which the documents then need too.
    masks = rule.masks
    is_short = col("n_words") < min(map(len, rule.masks))
    if not items.filter(is_short).isEmpty():
        masks += ("#" * rule.min_words,)
    needed = least("n_words", lit(rule.window - rule.substitutions)).alias("needed")
    passage = Window.partitionBy("seed", "expected", "needed")
    item_seeds = materialize(
        _extract_seeds(items, "item_id", rule, masks, padding=1)
        .filter(is_short | (col("mask") < len(rule.masks)))
        .select("seed", col("around").alias("expected"), needed, "item_id")
        .distinct()
        .withColumn("sharers", bit_xor(xxhash64("item_id")).over(passage)),
        "benchmark-seeds",
    )
    # Nearly all of the corpus's seeds end here, in the task that read their text.
    seeds = _extract_seeds(
        repartition_if_small(select_key_and_text(docs)),
        "document",
        rule,
        masks,
        padding=0,
    )
    hits = materialize(
        bloom_filter_rows(seeds.drop("n_words", "mask"), item_seeds, "seed"), "hits"
    )
    passages = item_seeds.drop("item_id").distinct()
    compared = _score_best_window(lookup(hits, passages, ["seed"]), rule)
    verified = compared.filter("agreeing >= needed").selectExpr(
        "document",
        "sharers",
        "position AS first_word",
        "position + span - 1 AS last_word",
        "agreeing AS agreeing_words",
    )
    return verified, item_seeds.select("sharers", "item_id").distinct()


def _extract_seeds(
    texts: DataFrame, key: str, rule: OverlapRule, masks: tuple[str, ...], padding: int
) -> DataFrame:
    """Every `seed` of every text, with its `position`, `span` and the word hashes `around` it.

    `padding` stands for the words beyond a text's ends. The two sides use different values.
    """
    context = rule.reach + rule.window
    pad = lit(padding).cast("long")
    hashes = transform(_tokenize_text(), lambda word: xxhash64(word))
    padded = concat(
        array_repeat(pad, rule.reach), hashes, array_repeat(pad, rule.window)
    )
    firsts = sequence(lit(0), "n_words", lit(_STRETCH_WORDS))
    stretch = F.slice("padded", col("first") + 1, _STRETCH_WORDS + context)

    def seed(mask: str) -> str:
        hashed = ", ".join(
            f"stretch[at + {rule.reach + place}]"
            for place in _get_hashed_positions(mask)
        )
        return f"WHEN {masks.index(mask)} THEN xxhash64(mask, {hashed})"

    return (
        with_columns_once(texts, padded=padded)
        .withColumn("n_words", size("padded") - context)
        .withColumn("first", explode(firsts))
        .select(key, "n_words", "first", stretch.alias("stretch"))
        .withColumn("at", explode(sequence(lit(0), size("stretch") - context)))
        .select(
            "*", posexplode(lit([len(mask) for mask in masks])).alias("mask", "span")
        )
        .filter(f"at < {_STRETCH_WORDS} AND first + at + span <= n_words")
        .selectExpr(
            key,
            "n_words",
            "first + at AS position",
            "mask",
            "span",
            f"CASE mask {' '.join(map(seed, masks))} ELSE 0L END AS seed",
            f"slice(stretch, at + 1, {context}) AS around",
        )
    )


def _score_best_window(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add `agreeing`: the most words that agree in any window over the seed."""
    places = range(rule.reach + rule.window)
    agrees = " | ".join(
        f"if(around[{at}] = expected[{at}], {1 << at}L, 0L)" for at in places
    )
    windows = (((1 << rule.window) - 1) << first for first in range(rule.reach + 1))
    counts = (bit_count(col("agrees").bitwiseAND(window)) for window in windows)
    return with_columns_once(hits, agrees=expr(agrees)).withColumn(
        "agreeing", greatest(lit(0), *counts)
    )
