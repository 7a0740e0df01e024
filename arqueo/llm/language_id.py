"""Language identification using a string kernel.

Uses the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2016): the number of character
n-grams (lengths 1 to 4) that two passages share, normalized by each passage's n-gram count. N-grams
are hashed. A long text is represented by the mean of its passage vectors, so the full text contributes
without saturating the hash space. The classifier is one-vs-rest kernel ridge regression on Nystroem landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, collect_set, struct

from arqueo.llm.arrays import (
    iter_chunks,
    build_translation_table,
    to_list_array,
    map_chunks,
)
from arqueo.llm.frames import sample_per_label
from arqueo.operators.projection import evaluate_once
from arqueo.sources.scratch import scratch_scope, stage_with_metrics

UNDETERMINED = "und"

_LONGEST_NGRAM, _NGRAM_BITS = 4, 15
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_BITS
_PASSAGE_CHARS, _PASSAGES_PER_PRODUCT = 4096, 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
# Inverse softmax temperature. Regression outputs are near 1 for the correct language and near 0 for the others.
_SHARPNESS = 10.0
_MAX_FIT_TASKS = 32


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one column of ``weights`` for each of its ``languages``.

    The weights are the landmark n-gram vectors multiplied by their coefficients, so a batch is scored
    with a single matrix multiplication, without computing kernel rows against the landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def prediction(self, spark: SparkSession, text_col: Column | str) -> Column:
        """Return a struct column with the predicted language (``lang_pred``) and its ``score``."""
        broadcast_model = spark.sparkContext.broadcast((self.languages, self.weights))
        return map_chunks(
            text_col,
            lambda texts: _predict(texts, *broadcast_model.value),
            "lang_pred string, score double",
        )


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = 2000,
    landmarks: int = 256,
    ridge_alpha: float = 0.01,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, sampling up to ``examples_per_language`` rows by ``doc_id`` hash.

    The ``landmarks`` are split evenly across languages, with at least one each. Rows with a null in
    any of those columns or with no letters are ignored, and duplicate IDs count once.
    """
    labels = labelled_df.select("doc_id", col("lang").alias("label"))
    sample_df = sample_per_label(
        labelled_df.select("doc_id", "text"), labels, examples_per_language
    )
    num_partitions = min(
        labelled_df.sparkSession.sparkContext.defaultParallelism, _MAX_FIT_TASKS
    )
    with scratch_scope():
        valid_df = sample_df.filter(_has_letter("text")).repartition(
            num_partitions, "doc_id"
        )
        sample_df, metrics = stage_with_metrics(
            valid_df, languages=collect_set("label")
        )
        languages = tuple(sorted(metrics["languages"]))
        if not languages:
            return LanguageModel((), np.zeros((_NUM_NGRAM_BUCKETS, 0), np.float32))
        landmark_keys = (
            sample_df.select("place", "label")
            .orderBy("place", "label")
            .limit(max(landmarks, len(languages)))
        )
        vectors = map_chunks(
            "text", _sparse_vectors, "ngrams array<int>, values array<float>"
        )
        basis = (
            sample_df.join(broadcast(landmark_keys), ["place", "label"])
            .select(vectors.alias("v"))
            .select("v.*")
            .toArrow()
        )
        moments = _kernel_moments(sample_df.coalesce(num_partitions), basis, languages)
    landmark_vectors = _to_dense(basis)
    num_landmarks = len(basis)
    penalty = ridge_alpha * (landmark_vectors.T @ landmark_vectors)
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        moments[:, :num_landmarks] + penalty, moments[:, num_landmarks:], rcond=1e-9
    )[0]
    return LanguageModel(languages, landmark_vectors @ coefficients.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), based only on its full ``text``.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model
    has no languages. Ties resolve to the first language in sort order. Empty input returns no rows.
    """
    predictions = documents.select(
        "doc_id", model.prediction(documents.sparkSession, "text").alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, lowest_score: float = 0.4
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``lowest_score``, filling null ``lang`` with the prediction.

    The default threshold keeps text split evenly between two known languages. Scores are relative to
    the known languages only, so rejecting unknown languages may require a higher ``lowest_score``.
    A model with no languages cannot score text, so every row containing a letter is returned unchanged.
    """
    if not model.languages:
        return documents.filter(_has_letter("text"))
    df = documents.select(struct("*").alias("row"))
    df = evaluate_once(
        df, found=model.prediction(documents.sparkSession, "row.text")
    ).select("row", "found.*")
    filtered_df = df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= lowest_score)
    )
    return filtered_df.select(
        col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _kernel_moments(
    sample_df: DataFrame, basis: pa.Table, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute ``[K.T @ K | K.T @ Y]``, where K is the sample-by-landmark kernel matrix and Y holds the one-hot labels."""
    broadcast_basis = sample_df.sparkSession.sparkContext.broadcast(basis)
    shape = len(basis), len(basis) + len(languages)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_vectors = _to_dense(broadcast_basis.value)
        moments = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                [
                    _project_texts(_normalize_chunk(chunk), landmark_vectors)
                    for chunk in iter_chunks(batch["text"])
                ]
            )
            targets = batch["label"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            moments += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"moments": [moments.tobytes()]})

    partial_sums = (
        sample_df.select(col("text").cast("binary"), "label")
        .mapInArrow(compute_partition_moments, "moments binary")
        .collect()
    )
    broadcast_basis.unpersist()
    return sum(np.frombuffer(row.moments).reshape(shape) for row in partial_sums)


def _predict(
    chunk: list[bytes], languages: tuple[str, ...], weights: np.ndarray
) -> pa.StructArray:
    texts = _normalize_chunk(chunk)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if languages:
        outputs = _project_texts(texts, weights)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        labels[has_letter] = np.array(languages, object)[outputs.argmax(1)][has_letter]
        scores[has_letter] = (
            1
            / np.exp(_SHARPNESS * (outputs - outputs.max(1, keepdims=True))).sum(1)[
                has_letter
            ]
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores.round(4)], ["lang_pred", "score"]
    )


def _normalize_chunk(chunk: list[bytes]) -> list[str]:
    return [
        f" {text.translate(_LETTER_TRANSLATION_TABLE).decode(errors='replace').lower()} "
        for text in chunk
    ]


def _project_texts(texts: list[str], matrix: np.ndarray) -> np.ndarray:
    """Multiply each text's n-gram vector by ``matrix``."""
    projections = np.zeros((len(texts), matrix.shape[1]))
    for text_indices, scales, presence in _presence_batches(texts):
        np.add.at(projections, text_indices, presence @ matrix * scales)
    return projections


def _sparse_vectors(chunk: list[bytes]) -> pa.StructArray:
    vectors = np.zeros((len(chunk), _NUM_NGRAM_BUCKETS), np.float32)
    for text_indices, scales, presence in _presence_batches(_normalize_chunk(chunk)):
        for text_index, passage_vector in zip(text_indices, presence * scales):
            vectors[text_index] += passage_vector
    counts, (rows, ngrams) = np.count_nonzero(vectors, axis=1), np.nonzero(vectors)
    columns = to_list_array(counts, ngrams.astype(np.int32)), to_list_array(
        counts, vectors[rows, ngrams]
    )
    return pa.StructArray.from_arrays(columns, ["ngrams", "values"])


def _to_dense(basis: pa.Table) -> np.ndarray:
    vectors = np.zeros((len(basis), _NUM_NGRAM_BUCKETS), np.float32)
    for vector, ngrams, values in zip(vectors, basis["ngrams"], basis["values"]):
        vector[ngrams.values.to_numpy()] = values.values.to_numpy()
    return vectors.T


def _presence_batches(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of passages as (source text indices, weights in the text vector, binary n-gram presence matrix)."""
    passages = _split_passages(texts)
    buffer = np.empty((_PASSAGES_PER_PRODUCT, _NUM_NGRAM_BUCKETS), np.float32)
    while batch := list(islice(passages, _PASSAGES_PER_PRODUCT)):
        scales = np.empty((len(batch), 1), np.float32)
        for row, (_, weight, passage) in enumerate(batch):
            buffer[row] = presence = _ngrams_present(passage)
            scales[row] = weight / np.sqrt(np.count_nonzero(presence))
        yield np.array([text_index for text_index, _, _ in batch]), scales, buffer[
            : len(batch)
        ]


def _split_passages(texts: list[str]) -> Iterator[tuple[int, float, str]]:
    """Split each text into equal-sized passages that overlap so no n-gram is lost at a boundary."""
    for text_index, text in enumerate(texts):
        num_passages = ceil(len(text) / _PASSAGE_CHARS)
        for i in range(num_passages):
            start = i * len(text) // num_passages
            end = (i + 1) * len(text) // num_passages
            yield text_index, 1 / num_passages, text[start : end + _LONGEST_NGRAM - 1]


def _ngrams_present(passage: str) -> np.ndarray:
    code_points = np.frombuffer(passage.encode("utf-32-le"), "<u4").astype(np.uint64)
    presence = np.zeros(_NUM_NGRAM_BUCKETS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        presence[(hashes >> 64 - _NGRAM_BITS).view(np.int64)] = True
    return presence
