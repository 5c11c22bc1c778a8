"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

Sentence toxicity is a logistic regression on word features. A document is toxic if any of its
sentences is, modelled as the *noisy-or* ``1 - prod(1 - p)``. Fitting this to document labels
attributes each label to the sentences that explain it, so the model can also identify them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cashloom.functions.expressions import named
from cashloom.llm.arrays import (
    flatten_list_column,
    to_list_column,
    sizes_to_offsets,
    find_run_offsets,
    rebatch_by_text_size,
)
from cashloom.llm.prefix_sums import add_start_offset
from cashloom.llm.sentences import Sentences, split_sentences
from cashloom.llm.workers import ship_package_to_executors
from cashloom.session import materialize

THRESHOLD = 0.3
TEXT_BYTES_PER_BATCH = 1 << 20
# Fixed per-example cost against the sample budget, which also caps the number of examples.
EXAMPLE_OVERHEAD_BYTES = 128
FEATURE_LOOKUP_BITS = 20
VALID_TEXT = "make_valid_utf8(text) AS text"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    ``max_sample_bytes`` caps the labelled text collected to the driver; whole documents are sampled
    in pseudorandom order up to that limit. A feature is selected only if its sentences are
    associated with toxic documents by a log-likelihood ratio of at least ``min_evidence``.
    ``label_noise`` is the assumed fraction of incorrect labels; without it, they would inflate the
    score of every long non-toxic text.
    """

    max_sample_bytes: int = 24 << 20
    min_evidence: float = 8.0
    label_noise: float = 0.02
    l2_penalty: float = 0.0003
    steps: int = 300
    step_size: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model over a sorted array of ``features``.

    A sentence's log odds are ``bias`` plus the ``weights`` of the features it contains. Weights are
    non-negative, so benign words cannot offset toxic ones.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, sentences: Sentences) -> np.ndarray:
        """Return the log odds that each sentence is toxic."""
        bit_mask = (1 << FEATURE_LOOKUP_BITS) - 1
        prefilter = np.zeros(bit_mask + 1, bool)
        prefilter[self.features & bit_mask] = True
        hits = np.flatnonzero(prefilter[sentences.features & bit_mask])
        hits = hits[np.isin(sentences.features[hits], self.features)]
        features, sentence_idx = _deduplicate_feature_pairs(
            sentences.features[hits], sentences.owners[hits]
        )
        weights = self.weights[np.searchsorted(self.features, features)]
        return self.bias + np.bincount(sentence_idx, weights, len(sentences.row))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit the model on text alone, using ``labels`` with a 0/1 ``toxic`` column per ``doc_id``.

    Null labels, null ids and labels without a matching document are dropped. An id with multiple
    labels is toxic if any is positive. With no toxic examples, the model predicts nothing as toxic.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named(toxic="max(toxic > 0)"))
    )
    cost_expr = f"sum(coalesce(octet_length(text), 0) + {EXAMPLE_OVERHEAD_BYTES})"
    examples = materialize(
        docs.groupBy("doc_id")
        .agg(*named(cost=cost_expr, lot="xxhash64(doc_id)"))
        .where(f"cost <= {config.max_sample_bytes}")
        .join(doc_labels, "doc_id")
    )
    sample = add_start_offset(examples, [], "cost", ["lot", "doc_id"]).where(
        f"start + cost <= {config.max_sample_bytes}"
    )
    bags = (
        ship_package_to_executors(docs.select("doc_id", "text"))
        .join(broadcast(sample.select("doc_id", "toxic")), "doc_id")
        .selectExpr("xxhash64(doc_id, text) AS lot", "toxic", VALID_TEXT)
        .mapInArrow(
            _to_feature_bags, "lot long, toxic boolean, sentences array<array<int>>"
        )
        .toArrow()
    )
    return _fit(bags.sort_by("lot"), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row and return ``doc_id``, ``score``, ``predicted`` and ``offending``.

    ``predicted`` is 1 when ``score >= threshold``. ``offending`` lists the sentences at or above
    the threshold, and always includes the top-scoring sentence of a flagged document. Each entry
    has ``start`` (in code points), ``score`` and ``text``.

    Every sentence contributes to the score. Null text or text with no words scores 0. Rows are
    scored independently, including duplicates. Other columns are ignored, and empty input produces
    an empty result.
    """
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", VALID_TEXT)
    scored = ship_package_to_executors(texts).mapInArrow(
        partial(_score_batches, model=model, threshold=threshold),
        "doc_id long, score double, offending array<struct<start:long, score:double, text:string>>",
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "offending")


def _deduplicate_feature_pairs(
    features: np.ndarray, sentence_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (feature, sentence index) pairs, sorted by feature and then sentence."""
    pairs = np.stack([sentence_idx, features], axis=1, dtype="<u4", casting="unsafe")
    packed_pairs = pairs.view("<u8").ravel()
    packed_pairs.sort()
    is_first = np.ones(len(packed_pairs), bool)
    is_first[1:] = packed_pairs[1:] != packed_pairs[:-1]
    return pairs[:, 1][is_first], pairs[:, 0][is_first]


def _to_feature_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        sentences = split_sentences(batch["text"])
        sentence_offsets = np.searchsorted(
            sentences.owners, np.arange(len(sentences.row) + 1)
        )
        row_offsets = np.searchsorted(sentences.row, np.arange(len(batch) + 1))
        bags = to_list_column(
            to_list_column(sentences.features.view(np.int32), sentence_offsets),
            row_offsets,
        )
        yield batch.drop_columns("text").append_column("sentences", bags)


def _fit(bags: pa.Table, config: Training) -> ToxicityModel:
    """Maximise the noisy-or likelihood with Adam, projecting onto non-negative weights."""
    is_toxic = bags["toxic"].to_numpy()
    noise = max(config.label_noise, 1e-9)
    sentences = pc.list_flatten(bags["sentences"])
    doc_idx = pc.list_parent_indices(bags["sentences"]).to_numpy().astype(np.int32)
    if not is_toxic[doc_idx].any():
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -np.inf)
    lengths = pc.list_value_length(sentences).to_numpy()
    sentence_weights = _duplicate_sentence_weights(
        flatten_list_column(sentences), lengths
    )
    features, sentence_idx = _deduplicate_feature_pairs(
        flatten_list_column(sentences),
        np.repeat(np.arange(len(doc_idx), dtype=np.int32), lengths),
    )
    is_selected = _toxic_feature_mask(
        features,
        sentence_weights[sentence_idx],
        is_toxic[doc_idx][sentence_idx],
        config.min_evidence,
    )
    features, feature_idx = np.unique(features[is_selected], return_inverse=True)
    sentence_idx = sentence_idx[is_selected]

    # The last parameter is the bias.
    params = np.append(np.zeros(len(features)), np.log(is_toxic.sum() / len(doc_idx)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        log_odds = params[-1] + np.bincount(
            sentence_idx, params[feature_idx], len(doc_idx)
        )
        hazards = np.logaddexp(0, log_odds)
        p_clean = (1 - 2 * noise) * np.exp(
            -np.bincount(doc_idx, hazards, len(is_toxic))
        )
        doc_grad = p_clean / (noise + p_clean - is_toxic)
        sentence_grad = doc_grad[doc_idx] * -np.expm1(-hazards)
        feature_grad = np.bincount(
            feature_idx, sentence_grad[sentence_idx], len(features)
        )
        gradient = np.append(
            feature_grad + config.l2_penalty * params[:-1], sentence_grad.sum()
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= config.step_size * first_moment / (1 - 0.9**step) / scale
        params[:-1] = np.maximum(params[:-1], 0)
    nonzero_idx = np.flatnonzero(params[:-1])
    return ToxicityModel(features[nonzero_idx], params[nonzero_idx], params[-1])


def _duplicate_sentence_weights(
    features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Weight each sentence by 1 / n, where n is the number of sentences with the same words."""
    digests = np.add.reduceat(features, sizes_to_offsets(lengths)[:-1], dtype=np.int64)
    _, inverse, counts = np.unique(digests, return_inverse=True, return_counts=True)
    return (1 / counts).astype(np.float32)[inverse]


def _toxic_feature_mask(
    features: np.ndarray,
    weights: np.ndarray,
    in_toxic_doc: np.ndarray,
    min_evidence: float,
) -> np.ndarray:
    """Return a mask over sorted ``features`` marking those overrepresented in toxic documents.

    Counts sentences rather than documents: toxic text tends to repeat its toxic terms, so a few
    documents can be enough to identify one. Duplicate sentences have a combined weight of one.
    """
    run_offsets = find_run_offsets(features)
    n_total = np.add.reduceat(weights, run_offsets[:-1]).astype(float)
    n_toxic = np.add.reduceat(weights * in_toxic_doc, run_offsets[:-1]).astype(float)

    base_rate = np.clip(n_toxic.sum() / n_total.sum(), 1e-9, 1 - 1e-9)
    rate = np.clip(n_toxic / n_total, 1e-9, 1 - 1e-9)
    divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return np.repeat(
        (rate > base_rate) & (n_total * divergence >= min_evidence),
        np.diff(run_offsets),
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        sentences = split_sentences(batch["text"])
        hazards = np.logaddexp(0, model.log_odds(sentences))
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-np.bincount(sentences.row, hazards, len(batch)))
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, sentences.row, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )

        flagged_idx = np.flatnonzero(sentence_scores >= cutoffs[sentences.row])
        texts = pc.utf8_rtrim_whitespace(sentences.text.take(flagged_idx)).cast(
            pa.string()
        )
        offending = to_list_column(
            pa.StructArray.from_arrays(
                [sentences.start[flagged_idx], sentence_scores[flagged_idx], texts],
                ["start", "score", "text"],
            ),
            np.searchsorted(sentences.row[flagged_idx], np.arange(len(batch) + 1)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": np.abs(doc_scores),
                "offending": offending,
            }
        )
