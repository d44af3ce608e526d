"""Deobfuscate texts and score them for toxicity.

The model is trained on labelled documents in two steps:

1. Learn a lexicon of *cues*: words and word prefixes that are significantly more frequent in toxic documents.
   Each cue is weighted by how specific it is to those documents.
2. Fit a logistic regression that maps a text's cue features to a probability. It is trained on out-of-fold
   features, so the probabilities generalize to unseen texts.

A score depends only on the model and the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    chunk_strings,
    chunk_text_batches,
)
from tillhouse.llm.corpus import select_hashed_texts, text_or_empty
from tillhouse.llm.deobfuscation import (
    Deobfuscator,
    fit_deobfuscator,
    deobfuscate_texts,
)
from tillhouse.session import stage

_NUM_FOLDS = 5
_PREFIX_LENGTHS = range(3, 9)
# A prefix is a cue only if it acts as a stem, shared by this many distinct words found mostly in toxic documents.
_WORDS_PER_STEM = 3
# Suffix that marks a whole-word cue.
_WORD_END = " "
# The log-likelihood ratio at which a cue gets half its weight, and the ratio below which it is discarded.
_CONVINCING_EVIDENCE, _LEAST_EVIDENCE = 12.0, 8.0
# Smoothing term added to a text's word count, so one cue in a very short text does not produce a high rate.
_PRIOR_WORDS = 100
# Cap on the cue rate feature, in cues per hundred words.
_SATURATING_RATE = 3.0
_FEATURES = ["cue_rate", "cue_variety", "length"]
_L2_PENALTY = 0.05
# Synthetic non-toxic examples with no cues, so a model trained without labels predicts non-toxic for everything.
_PRIOR_CLEAN_EXAMPLES = 4

_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_NON_LETTER_PATTERN = r"[^\pL\pM\x00-\x7F]+"


@dataclass(frozen=True)
class Lexicon:
    """Cues and their weights, between 0 and 1."""

    cues: pa.Array
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the cue rate, cue variety and length features, with one row per deobfuscated text."""
        words, rows = _extract_words(texts)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_weights = self._weigh(encoded.dictionary)
        matches = np.flatnonzero(word_weights[word_ids])
        matched_rows, matched_word_ids = np.unique(
            [rows[matches], word_ids[matches]], axis=1
        )

        lengths = np.bincount(rows, minlength=len(texts)) + _PRIOR_WORDS
        cue_rate = (
            100
            * np.bincount(rows[matches], word_weights[word_ids[matches]], len(texts))
            / lengths
        )
        cue_variety = np.bincount(
            matched_rows, word_weights[matched_word_ids], len(texts)
        )
        return np.column_stack(
            [
                np.sqrt(np.minimum(cue_rate, _SATURATING_RATE)),
                np.log1p(cue_variety),
                np.log(lengths / _PRIOR_WORDS),
            ]
        )

    def _weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight of the cues matching each word, or zero if none match."""
        whole_words = pc.binary_join_element_wise(
            words, pa.scalar("", words.type), pa.scalar(_WORD_END, words.type)
        )
        forms = [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in _PREFIX_LENGTHS
            ),
        ]
        cues = self.cues.cast(words.type)
        weights = np.append(self.weights, 0.0)
        return np.max(
            [
                weights[pc.index_in(form, cues).fill_null(-1).to_numpy()]
                for form in forms
            ],
            axis=0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    restorer: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        features = [
            self.lexicon.features(self.restorer.restore(chunk))
            for chunk in chunk_strings(texts)
        ]
        return _sigmoid(_add_intercept(np.vstack(features)) @ self.coefficients)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on `labels`, which holds `(doc_id, toxic)` rows where `toxic` is 0 or 1.

    The character model is fitted on all `documents`. The classifier is fitted on at most `max_examples` labelled
    ids, sampled by hash, and keeps the `max_cues` best supported cues. Null labels and ids are ignored. An id with
    multiple labels is toxic if any label is, and only one text per id is used for training.
    With no documents or labels, the model predicts non-toxic for everything.
    """
    deobfuscator = fit_deobfuscator(documents)
    examples = deobfuscate_texts(
        _select_training_examples(documents, labels, max_examples), deobfuscator
    )
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod(F.xxhash64("restored_text"), F.lit(_NUM_FOLDS))
    examples = stage(
        examples.select(
            F.col("restored_text").alias("text"), "toxic", fold.alias("fold")
        )
    )

    cues, cue_counts, total_counts = _count_cue_words(examples, max_cues)
    out_of_fold_lexicons = [
        _build_lexicon(
            cues,
            cue_counts.sum(axis=1) - cue_counts[:, fold],
            total_counts.sum(axis=0) - total_counts[fold],
        )
        for fold in range(_NUM_FOLDS)
    ]
    coefficients = _fit_logistic(*_out_of_fold_features(examples, out_of_fold_lexicons))
    return ToxicityModel(
        deobfuscator,
        _build_lexicon(cues, cue_counts.sum(axis=1), total_counts.sum(axis=0)),
        coefficients,
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a row's `text` as a whole is toxic.

    No other column is read, so identical texts get the same score. Null or empty text is scored as having no cues.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(F.make_valid_utf8(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and including duplicates, without a shuffle."""
    return documents.filter(toxicity_score(model) < threshold)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    texts = select_hashed_texts(documents)
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    matched_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words (runs of letters) and the row index of the text each one came from."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(texts, _NON_ASCII_NON_LETTER_PATTERN, " ")
    )
    word_lists = pc.ascii_split_whitespace(
        from_byte_buffer(_LETTERS_ONLY[data], offsets).view(pa.large_string())
    )
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    return (
        word_lists.flatten().filter(is_word),
        word_lists.value_parent_indices().to_numpy()[is_word],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency by fold and label. The empty string holds the total over all words."""
    for batch in chunk_text_batches(batches):
        words, rows = _extract_words(batch["text"])
        doc_words = (
            pa.table({"word": words, "row": rows})
            .group_by(["word", "row"], use_threads=False)
            .aggregate([])
        )
        cells = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
            doc_words["row"].to_numpy()
        ]
        for word_array in (
            doc_words["word"],
            pa.repeat(pa.scalar("", words.type), len(doc_words)),
        ):
            grouped = pa.table({"word": word_array, "cell": cells}).group_by(
                ["word", "cell"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                ["word", "cell", "uses"]
            ).to_batches()


def _count_cue_words(
    examples: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the top candidate cues, their counts by fold and label, and the total word counts by fold and label."""
    doc_frequencies = examples.mapInArrow(
        _count_document_frequencies, "word string, cell bigint, uses bigint"
    )
    count_cols = [f"uses_{cell}" for cell in range(2 * _NUM_FOLDS)]
    aggregations = [
        F.expr(f"sum(if(cell = {cell}, uses, 0))").alias(name)
        for cell, name in enumerate(count_cols)
    ]
    word_counts = stage(doc_frequencies.groupBy("word").agg(*aggregations))
    totals_row = word_counts.filter("word = ''").select(*count_cols).first() or [
        0
    ] * len(count_cols)
    total_counts = np.reshape(list(totals_row), (_NUM_FOLDS, 2))

    whole_word = F.concat("word", F.lit(_WORD_END))
    forms = F.array_distinct(
        F.array(
            whole_word,
            *(F.substring(whole_word, 1, length) for length in _PREFIX_LENGTHS),
        )
    )
    cues = word_counts.filter("word <> ''").select(
        F.explode(forms).alias("cue"), *count_cols
    )
    clean_count, toxic_count = (
        sum(map(F.col, count_cols[label::2])) for label in (0, 1)
    )
    cues = cues.groupBy("cue").agg(
        F.count_if(toxic_count > clean_count).alias("words"),
        *(F.sum(c).alias(c) for c in count_cols),
    )
    cues = cues.filter(
        F.col("cue").endswith(_WORD_END) | (F.col("words") >= _WORDS_PER_STEM)
    )

    # A cue's log-likelihood ratio is at most toxic_count * -log(base_rate), so rarer cues cannot reach the threshold.
    base_rate = _toxic_base_rate(total_counts.sum(axis=0))
    candidates = cues.filter(
        (toxic_count * -np.log(base_rate) >= _LEAST_EVIDENCE)
        & (toxic_count > base_rate * (clean_count + toxic_count))
    )
    scaled_residual = (toxic_count - base_rate * (clean_count + toxic_count)) / F.sqrt(
        clean_count + toxic_count
    )
    top_cues = candidates.orderBy(scaled_residual.desc(), "cue").limit(limit).toArrow()
    cue_counts = np.column_stack(
        [top_cues[name].to_numpy() for name in count_cols]
    ).reshape(-1, _NUM_FOLDS, 2)
    return top_cues["cue"].combine_chunks(), cue_counts, total_counts


def _toxic_base_rate(total_counts: np.ndarray) -> float:
    return float((total_counts[1] + 1) / (total_counts.sum() + 2))


def _build_lexicon(
    cues: pa.Array, cue_counts: np.ndarray, total_counts: np.ndarray
) -> Lexicon:
    """Weight each cue by how far its toxic rate exceeds the base rate, and by its statistical significance."""
    base_rate = _toxic_base_rate(total_counts)
    cue_totals = cue_counts.sum(axis=1)
    expected_counts = np.maximum(cue_totals, 1)[:, None] * [1 - base_rate, base_rate]
    log_likelihood_ratio = (
        cue_counts * np.log(np.maximum(cue_counts, 1) / expected_counts)
    ).sum(axis=1)
    specificity = (cue_counts[:, 1] / (cue_totals + 1) - base_rate) / (1 - base_rate)
    is_significant = (log_likelihood_ratio >= _LEAST_EVIDENCE) & (specificity > 0)
    return Lexicon(
        cues.filter(is_significant),
        (specificity**2 * _sigmoid(log_likelihood_ratio - _CONVINCING_EVIDENCE))[
            is_significant
        ],
    )


def _out_of_fold_features(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                yield pa.record_batch(
                    [*lexicon.features(held_out["text"]).T, held_out["toxic"]],
                    [*_FEATURES, "toxic"],
                )

    schema = ", ".join([*(f"{name} double" for name in _FEATURES), "toxic int"])
    features = examples.mapInArrow(extract_features, schema).toArrow()
    features = features.sort_by([(name, "ascending") for name in features.column_names])
    return (
        np.column_stack([features[name].to_numpy() for name in _FEATURES]),
        features["toxic"].to_numpy(),
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method with a capped step size."""
    design = _add_intercept(
        np.vstack([features, np.zeros((_PRIOR_CLEAN_EXAMPLES, len(_FEATURES)))])
    )
    labels = np.concatenate([labels, np.zeros(_PRIOR_CLEAN_EXAMPLES)])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(design @ coefficients)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + _L2_PENALTY * coefficients
        )
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
