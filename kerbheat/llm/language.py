"""Language identification using string kernels (Ionescu, Popescu and Cahill, 2016).

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up to a limit,
normalized so that a text's kernel with itself is 1. A one-vs-rest ridge regression is fitted for each language
in the span of a few landmark texts (the Nyström approximation).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    slice_texts,
)
from kerbheat.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    text_column,
    uniform,
)
from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import materialise
from kerbheat.plans.ranking import rank_top_k

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SAMPLE_SLICES = 64
_FIT_TASKS = 16
_CHUNK_CHARACTERS = 1 << 16
_MAX_MATRIX_CELLS = 1 << 21
_GRAM_BLOCK_SIZE = 1 << 14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per n-gram in ``grams`` and one column per language.

    ``weights`` is the landmarks' presence matrix multiplied by their dual coefficients. Precomputing this product
    gives the same scores as building each text's kernel row, at a fraction of the cost.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    examples: DataFrame,
    max_examples_per_language: int = 1024,
    max_languages: int = 128,
    max_landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``examples`` (doc_id, text, lang), using at most ``max_examples_per_language`` rows per language.

    Only the ``max_languages`` most frequent labels are learned. Ids only affect which rows are sampled. Rows with a
    null language or no letters are ignored; if no rows remain, the model has no languages. The normal equations are
    accumulated per partition, and their size is bounded by ``max_landmarks``.
    """
    sample = _sample_examples(examples, max_examples_per_language, max_languages)
    ngrams_col = F.arrow_udf(
        lambda texts: _to_ngram_lists(texts, max_ngram_length), "array<int>"
    )("text")
    sample = materialise(
        sample.select("lang", "draw", "rank", ngrams_col.alias("grams"))
    )
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), max_ngram_length, np.empty(0, np.int32), np.empty((0, 0), np.float32)
        )

    candidates = rank_top_k(
        sample.filter(F.col("rank") == 1), ["draw"], max_landmarks, by=["lang"]
    )
    landmarks = _to_numpy_arrays(
        candidates.orderBy("rank", "lang")
        .limit(max_landmarks)
        .select("grams")
        .toArrow()["grams"]
    )
    grams = np.unique(np.concatenate(landmarks))
    presence = _build_presence_matrix(landmarks, grams, bool).T
    scales = _inverse_norms(landmarks)
    landmark_kernel = _presence_product(landmarks, grams, presence) * scales

    accumulate = partial(
        _accumulate_normal_equations,
        grams=grams,
        holds=presence,
        scales=scales,
        languages=languages,
    )
    partial_sums = (
        sample.repartition(_FIT_TASKS).mapInArrow(accumulate, "sums binary").collect()
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmarks), -1) for row in partial_sums
    )
    gram_matrix, moments = np.hsplit(sums, [len(landmarks)])
    dual_coef = (
        np.linalg.lstsq(gram_matrix + ridge * landmark_kernel, moments, rcond=1e-10)[0]
        * scales[:, None]
    )
    weights = np.vstack(
        [
            presence[i : i + _GRAM_BLOCK_SIZE] @ dual_coef
            for i in range(0, len(grams), _GRAM_BLOCK_SIZE)
        ]
    )
    return LanguageModel(languages, max_ngram_length, grams, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the highest regression output, clipped to 0..1), based on the full ``text``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Rows are scored independently, without a shuffle, so duplicate
    rows and null ids need no special handling. Output columns overwrite input columns of the same name.
    """
    return restore_input_columns(
        _with_predictions(docs, model), docs, "lang_pred", "score"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.0
) -> DataFrame:
    """Filter ``docs`` to the rows whose language is identified with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages gives no grounds for rejecting a text, so in that case
    only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_column().rlike(_LETTER_PATTERN))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return restore_input_columns(
        _with_predictions(docs, model).filter(is_identified), docs
    )


def hash_char_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct 32-bit n-gram hashes of ``text``, lowercased and padded with a space on each side."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    grams = np.empty(0, np.int32)
    for start in range(0, len(code_points), _CHUNK_CHARACTERS):
        chunk = code_points[start : start + _CHUNK_CHARACTERS + max_ngram_length - 1]
        hashes, hash_arrays = np.ones_like(chunk), [grams]
        for offset in range(min(max_ngram_length, len(chunk))):
            hashes = hashes[: len(chunk) - offset] * _HASH_MULTIPLIER
            hashes = (hashes ^ (hashes >> 15)) + chunk[offset:]
            hash_arrays.append(hashes.view(np.int32))
        grams = np.sort(np.concatenate(hash_arrays))
        grams = grams[run_start_mask(grams)]
    return grams


def _sample_examples(
    examples: DataFrame, max_per_language: int, max_languages: int
) -> DataFrame:
    """Downsample each language during the scan, then cap its row count using salted slices to avoid task skew."""
    labeled = examples.select(
        text_column().alias("text"),
        text_column("lang").alias("lang"),
        uniform("doc_id", text_column()).alias("draw"),
    ).filter(F.col("lang").isNotNull())
    top_languages = (
        labeled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    sampled = lookup_join(labeled, top_languages, ["lang"])
    sampled = sampled.filter(
        F.when(
            F.col("draw") * F.col("count") <= 2 * max_per_language,
            F.col("text").rlike(_LETTER_PATTERN),
        )
    )
    num_slices = min(_SAMPLE_SLICES, max_per_language)
    salted = sampled.withColumn("slice", F.pmod(F.hash("draw"), F.lit(num_slices)))
    return rank_top_k(
        salted, ["draw"], max_per_language // num_slices, by=["lang", "slice"]
    )


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    predict = F.arrow_udf(
        lambda texts: _predict_batch(texts, model),
        "struct<lang_pred: string, score: double>",
    )
    # Expand the struct with a generator (inline) so that a downstream filter doesn't evaluate the UDF a second time.
    return stash_input_columns(docs, prediction=predict(text_column())).select(
        "*", F.inline(F.array("prediction"))
    )


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    lang_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    for chunk in slice_texts(texts) if model.languages else ():
        indexed_texts = enumerate(_decode_texts(texts[chunk]), chunk.start)
        row_grams = {
            row: hash_char_ngrams(text, model.longest_gram)
            for row, text in indexed_texts
            if any(map(str.isalpha, text))
        }
        if row_grams:
            outputs = _presence_product(
                list(row_grams.values()), model.grams, model.weights
            )
            lang_indices[list(row_grams)], scores[list(row_grams)] = outputs.argmax(
                axis=1
            ), outputs.max(axis=1).clip(0, 1)
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    grams: np.ndarray,
    holds: np.ndarray,
    scales: np.ndarray,
    languages: tuple,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's contribution to ``[K.T @ K, K.T @ Y]``.

    K is the kernel between examples and landmarks, and Y is the one-hot label matrix. ``holds`` is the landmarks'
    presence matrix (n-grams by landmarks) and ``scales`` contains their inverse norms.
    """
    sums = np.zeros((len(scales), len(scales) + len(languages)))
    for batch in batches:
        kernel = (
            _presence_product(_to_numpy_arrays(batch["grams"]), grams, holds) * scales
        )
        one_hot_labels = np.eye(len(languages))[
            [languages.index(lang) for lang in batch["lang"].to_pylist()]
        ]
        sums += kernel.T @ np.hstack([kernel, one_hot_labels])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _presence_product(
    ngram_sets: list[np.ndarray], grams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by ``matrix``, in blocks to bound memory use."""
    product = np.zeros((len(ngram_sets), matrix.shape[1]))
    block_rows = max(1, _MAX_MATRIX_CELLS // len(grams))
    for row in range(0, len(ngram_sets), block_rows):
        presence = _build_presence_matrix(
            ngram_sets[row : row + block_rows], grams, np.float32
        )
        for col in range(0, len(grams), _GRAM_BLOCK_SIZE):
            product[row : row + block_rows] += (
                presence[:, col : col + _GRAM_BLOCK_SIZE]
                @ matrix[col : col + _GRAM_BLOCK_SIZE]
            )
    return product * _inverse_norms(ngram_sets)[:, None]


def _build_presence_matrix(
    ngram_sets: list[np.ndarray], grams: np.ndarray, dtype: type
) -> np.ndarray:
    matrix = np.zeros((len(ngram_sets), len(grams)), dtype)
    for row, text_grams in zip(matrix, ngram_sets):
        indices = np.searchsorted(grams[:-1], text_grams)
        row[indices[grams[indices] == text_grams]] = 1
    return matrix


def _inverse_norms(ngram_sets: list[np.ndarray]) -> np.ndarray:
    return 1 / np.sqrt([len(grams) for grams in ngram_sets])


def _to_ngram_lists(texts: pa.Array, max_ngram_length: int) -> pa.Array:
    ngram_sets = [
        hash_char_ngrams(text, max_ngram_length) for text in _decode_texts(texts)
    ]
    return to_list_array(
        np.concatenate(ngram_sets),
        lengths_to_offsets([len(grams) for grams in ngram_sets]),
    )


def _to_numpy_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [grams.values.to_numpy() for grams in lists]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
