"""Language identification using one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy in bits per character. It is
rejected if that value exceeds the language's threshold, which is calibrated on held-out texts.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    lit,
    percentile,
    pmod,
    tanh,
    xxhash64,
)

from lossrun.llm.batches import unique_column_name, sanitize_utf8
from lossrun.llm.kneser_ney import (
    CharacterModels,
    NgramModel,
    fit_models,
    with_cross_entropies,
)

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10


class Calibration(NamedTuple):
    """A language's typical cross-entropy and rejection threshold, in bits per character."""

    typical: float
    limit: float


class LanguageModels(NamedTuple):
    """Character models with one calibration per language."""

    characters: CharacterModels
    calibrations: Sequence[Calibration]

    @property
    def languages(self) -> Sequence[NgramModel]:
        """The per-language models, sorted by name."""
        return self.characters.languages


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 500_000,
    false_rejections: float = 0.001,
) -> LanguageModels:
    """Fit on all rows with a ``lang`` and a ``text`` containing a letter, including duplicates.

    No n-grams are pruned. ``max_grams`` limits how many are sent to tasks and does not affect the
    results: the rest stay in a materialized table for the lifetime of the application.

    Thresholds are calibrated on a 10% holdout, using models trained without it. Each threshold
    rejects at most a ``false_rejections`` fraction of the language's own texts. It is also at least
    the midpoint between their median cross-entropy under that language and under the best other
    language, which approximates an unknown language. Languages with no held-out texts get a default
    threshold based on alphabet size.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        sanitize_utf8().alias("text"),
        (pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0).alias("withheld"),
    )
    full_models, calibration_models = fit_models(labelled, order, max_grams)
    calibrations = _calibrate(
        labelled.where("withheld"), calibration_models, false_rejections
    )
    return LanguageModels(
        full_models,
        [
            calibrations.get(m.name, _default_calibration(m))
            for m in full_models.languages
        ],
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits per character, ``score`` and ``rejected``.

    Only ``text`` is read, without truncation. The score is near 1 for typical text, 0.5 at the
    language's threshold, and approaches 0 beyond it. Ties are broken by language name. Null texts
    and texts with no letters are labelled ``und``, score 0 and are rejected. If ``models`` has no
    languages, every text is ``und``, but only null texts and those with no letters are rejected.

    Duplicate rows get identical results. Other columns pass through unless they share a name with
    an output column. Empty input produces empty output.
    """
    entropies_col = unique_column_name(docs, "entropies")
    min_entropy = array_min(entropies_col)
    best_index = array_position(entropies_col, min_entropy).cast("int") - 1

    def select_best(values: list, data_type: str = "double") -> Column:
        return get(lit(values).cast(f"array<{data_type}>"), best_index)

    best_lang = select_best([language.name for language in models.languages], "string")
    threshold = select_best([c.limit for c in models.calibrations])
    scale = select_best(
        [max(c.limit - c.typical, 0.1) / 4 for c in models.calibrations]
    )
    prediction_cols = {
        "lang_pred": coalesce(best_lang, lit(UNDETERMINED)),
        "score": coalesce(
            (1 + tanh((threshold - min_entropy) / scale / 2)) / 2, lit(0.0)
        ),
        "rejected": coalesce(min_entropy > threshold, isnull(entropies_col)),
        "cross_entropy": min_entropy,
    }
    scored = with_cross_entropies(docs, models.characters, entropies_col)
    return scored.withColumns(prediction_cols).drop(entropies_col)


def _default_calibration(model: NgramModel) -> Calibration:
    uniform_entropy = math.log2(model.alphabet + 1)
    return Calibration(uniform_entropy / 2, uniform_entropy + 1)


def _calibrate(
    holdout: DataFrame, models: CharacterModels, false_rejections: float
) -> dict[str, Calibration]:
    """Compute each language's median cross-entropy and threshold from values binned to 0.01 bit."""
    lang_names = lit([language.name for language in models.languages]).cast(
        "array<string>"
    )
    label_index = array_position(lang_names, col("lang")).cast("int") - 1
    other_entropies = F.filter("entropies", lambda _, i: i != label_index)
    raw_entropies = get("entropies", label_index), array_min(other_entropies)
    label_bits, best_other_bits = (ceil(bits * 100) / 100 for bits in raw_entropies)
    midpoint = coalesce(
        (F.median(label_bits) + F.median(best_other_bits)) / 2, F.median(label_bits) * 2
    )
    scored = with_cross_entropies(holdout, models, "entropies").where(
        label_bits.isNotNull()
    )
    thresholds = scored.groupBy("lang").agg(
        F.median(label_bits),
        greatest(percentile(label_bits, 1 - false_rejections), midpoint),
    )
    return {
        lang: Calibration(median, threshold)
        for lang, median, threshold in thresholds.collect()
    }
