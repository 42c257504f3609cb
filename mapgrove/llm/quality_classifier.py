"""A k-nearest-neighbour document quality classifier in a latent semantic space (Deerwester et al. 1990)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit

from mapgrove.llm.arrays import changes, from_list_array, segment_ids, to_list_array
from mapgrove.llm.sampling import bounded_sample, join_texts
from mapgrove.llm.texts import TextBuffer, prepare_for_udf, make_text_udf

# Character classes for word shape features. Any other byte, such as a lowercase letter, is class 0.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars)
        for byte in range(256)
    ]
)
_NUM_LENGTH_BUCKETS = 4

_NUM_WORD_TERMS = 768
_NUM_SHAPE_TERMS = _NUM_CHAR_CLASSES * _NUM_CHAR_CLASSES * _NUM_LENGTH_BUCKETS
NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS + 1

# Number of cosine similarities computed per batch.
_BLOCK_PRODUCTS = 2**18


class NeighbourModel(NamedTuple):
    """A ``projection`` from term weights to the latent space, and the examples' latent ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbour_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> NeighbourModel:
    """Fit the model on the documents that have a ``label`` of 0 or 1 in ``labels``; other labels are ignored.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which bounds both the training cost
    and the broadcast size. The latent space is spanned by the leading singular vectors of the examples' TF-IDF matrix.
    """
    sample = bounded_sample(
        labels.select("doc_id", "label").filter("label IN (0, 1)"), max_examples
    )
    weights_udf = make_text_udf(_term_weight_columns, "weights array<float>")
    examples = (
        join_texts(sample, docs)
        .select("doc_id", "label", weights_udf("text")["weights"].alias("weights"))
        .toArrow()
    )
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    weights = from_list_array(examples["weights"])[0].reshape(-1, NUM_TERMS)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _normalize_rows(weights * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
    )
    return NeighbourModel(
        projection,
        _normalize_rows(weights @ projection),
        examples["label"].to_numpy().astype(float),
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, num_neighbours: int = 9, exponent: float = 8
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the weighted fraction of its nearest examples that have label 1.

    Every text is compared with every example, and the ``num_neighbours`` nearest vote, including ties. Each vote is
    weighted by its cosine similarity, if positive, raised to ``exponent``, so that a few close examples of a rare kind
    outweigh distant ones. A text with no votes, such as a null or empty one, gets the mean label of the examples,
    or 0.5 if there are no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        local_model = NeighbourModel(*broadcast_model.value)
        return {
            "score": knn_vote(
                embed_texts(texts, local_model), local_model, num_neighbours, exponent
            )
        }

    score = least(make_text_udf(score_batch, "score double")("text")["score"], lit(1.0))
    return prepare_for_udf(docs.select("doc_id", "text")).select(
        "doc_id", score.alias("score")
    )


def embed_texts(texts: pa.Array, model: NeighbourModel) -> np.ndarray:
    """Return each text's unit vector in the latent space, or a zero vector if it has no words."""
    return _normalize_rows(_compute_term_weights(texts) @ model.projection)


def knn_vote(
    vectors: np.ndarray, model: NeighbourModel, num_neighbours: int, exponent: float
) -> np.ndarray:
    """Return the similarity-weighted mean label of each vector's nearest examples."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), model.labels.mean())
    kth = -min(num_neighbours, len(model.labels))
    batch_size = max(_BLOCK_PRODUCTS // len(model.labels), 1)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ model.vectors.T
        # The tolerance makes identical examples tie despite floating-point rounding.
        thresholds = np.maximum(np.partition(cosines, kth, axis=1)[:, kth] - 1e-12, 0)
        row_idx, neighbour_idx = np.divmod(
            np.flatnonzero(cosines > thresholds[:, None]), len(model.labels)
        )
        weights = cosines[row_idx, neighbour_idx] ** exponent
        total_weight = np.bincount(row_idx, weights, len(cosines))
        positive_weight = np.bincount(
            row_idx, weights * model.labels[neighbour_idx], len(cosines)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term counts.

    Each word yields two terms: its hash and its shape (first and last character class, and length bucket). A word that
    repeats the previous one gets a dedicated term instead of its shape. Shapes generalize across topics and languages.
    """
    words = TextBuffer.of(texts).words()
    doc_idx = segment_ids(words.bounds)
    hashes = TextBuffer.of(pc.ascii_lower(texts)).words().hashes()
    length_bucket = np.minimum(
        (words.ends - words.starts + 1) // 3, _NUM_LENGTH_BUCKETS - 1
    )
    class_pair = (
        _BYTE_TO_CHAR_CLASS[words.data[words.starts]] * _NUM_CHAR_CLASSES
        + _BYTE_TO_CHAR_CLASS[words.data[words.ends - 1]]
    )
    shapes = np.where(
        changes(hashes, doc_idx),
        class_pair * _NUM_LENGTH_BUCKETS + length_bucket,
        _NUM_SHAPE_TERMS,
    )
    terms = np.stack(
        [
            (hashes % np.uint64(_NUM_WORD_TERMS)).astype(np.int64),
            _NUM_WORD_TERMS + shapes,
        ]
    )
    counts = np.bincount(
        (doc_idx * NUM_TERMS + terms).ravel(), minlength=len(texts) * NUM_TERMS
    )
    return np.sqrt(counts.astype(np.float32)).reshape(-1, NUM_TERMS)


def _term_weight_columns(texts: pa.Array) -> dict[str, pa.Array]:
    return {
        "weights": to_list_array(
            _compute_term_weights(texts).ravel(), np.arange(len(texts) + 1) * NUM_TERMS
        )
    }


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
