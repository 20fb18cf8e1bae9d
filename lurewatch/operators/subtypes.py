"""Predict mail subtypes with a multinomial logistic regression trained on the labelled texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, broadcast, get, posexplode

from lurewatch.functions.terms import string_array
from lurewatch.operators.baseline import fit_vocabulary, require_terms
from lurewatch.operators.detectors import with_classifier_text
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    single_row,
    repartition_if_small,
)
from lurewatch.operators.multinomial import class_probabilities, fit_multinomial
from lurewatch.operators.scoring import with_offline_score

# Bounds the model size: there is one coefficient per subtype and term, and every task holds a copy.
MAX_SUBTYPES = 1000


def tag_subtypes(train_texts: DataFrame, mails: DataFrame) -> DataFrame:
    """Return one row per mail with its predicted `subtype`, `probability` and offline `band`.

    Uses the baseline vocabulary, fitted on all usable training rows. The model is trained on those
    that have a subtype, and each distinct spelling is a separate class, however rare. Raises
    ValueError unless there are between two and `MAX_SUBTYPES` classes.
    """
    subtyped_texts = train_texts.filter("subtype IS NOT NULL")
    subtypes = sorted(
        name
        for (name,) in subtyped_texts.select("subtype")
        .distinct()
        .take(MAX_SUBTYPES + 1)
    )
    if not 2 <= len(subtypes) <= MAX_SUBTYPES:
        raise ValueError(
            f"Training needs at least two subtypes, and at most {MAX_SUBTYPES}"
        )
    indexed_subtypes = posexplode(string_array(subtypes)).alias("label", "subtype")
    label_lookup = single_row(train_texts.sparkSession).select(indexed_subtypes)
    vocabulary = require_terms(fit_vocabulary(train_texts))
    examples = vocabulary.vectorize(
        subtyped_texts.drop("label").join(broadcast(label_lookup), "subtype")
    )
    weights = fit_multinomial(examples, len(vocabulary.terms), len(subtypes))
    vectors = vocabulary.vectorize(
        with_classifier_text(with_offline_score(repartition_if_small(mails)))
    )
    predictions = with_columns_once(
        vectors, chances=class_probabilities("features", weights)
    )
    max_probability = array_max("chances")
    tags = predictions.select(
        "mail_id",
        get(
            string_array(subtypes), array_position("chances", max_probability) - 1
        ).alias("subtype"),
        max_probability.alias("probability"),
        "band",
    )
    return deduplicate_mails(tags)
