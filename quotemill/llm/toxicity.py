"""A toxicity classifier with mitigation for identity term bias.

Toxic text often mentions identity groups, so a naive classifier learns that the terms themselves
are toxic. Counterfactual logit pairing (Garg et al., 2019) mitigates this: identity terms in each
labelled sentence are replaced with others of the same category, and any score change is penalised.

The model is a sparse logistic regression on binary word and stem features. Binary features keep a
single insult from being diluted in a long text, and sparsity keeps length from inflating the score.
"""

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    log,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.arrays import distinct_per_row, slice_by_bytes, listed
from quotemill.llm.fingerprints import Words
from quotemill.llm.tables import stored

TOXICITY_THRESHOLD = 0.7

# Identity terms grouped by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "latino",
        "mexican",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "latinos", "mexicans"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)

_STEM_BYTES = (4, 6)
_IS_WORD_BYTE = np.array(
    [
        byte > 127 or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_SLICE_BYTES = 2 * 1024**2
# Critical value of the G-test at p = 0.0001.
_MIN_G_STATISTIC = 15.1
_ROWS_PER_TASK = 20_000
_TRAINING_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("weight", "double")
    .add("features", VectorUDT())
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids, and
    the ``max_features`` most discriminative words and stems. Weights are in units of examples.
    ``penalty`` weights the elastic net term. ``lone_features`` weights extra single-feature rows,
    so that a toxic term scores high without the terms it co-occurred with. ``pairing`` weights the
    ``swaps`` counterfactuals of each sentence; 0 disables them.
    """

    max_examples: int = 50_000
    max_features: int = 2048
    penalty: float = 0.05
    lone_features: float = 0.3
    pairing: float = 5.0
    swaps: int = 3
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted word and stem hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, columns = _find_known_features(texts, self.features)
        logits = self.intercept + np.bincount(rows, self.weights[columns], len(texts))
        return (1 + np.tanh(logits / 2)) / 2


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the full ``text`` of documents that ``labels`` marks as ``toxic`` 0 or 1.

    Rows with a null id or label are ignored, and null text is treated as empty. Examples are
    deduplicated by text and label. Each class gets a prior of half an example, so single-class or
    empty input still yields a model, which scores every text at the smoothed toxic rate.
    """
    examples = stored(_sample_examples(docs, labels, config.max_examples))
    vocabulary = _select_features(examples, config.max_features)

    def build_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            yield from _build_example_rows(label, texts, vocabulary, config)
            if config.pairing:
                yield from _build_counterfactual_rows(texts, vocabulary, config)

    zero_vector = SparseVector(len(vocabulary) + 1, {})
    priors = docs.sparkSession.createDataFrame(
        [(0.0, 0.5, zero_vector), (1.0, 0.5, zero_vector)], _TRAINING_SCHEMA
    )
    training_df = stored(
        examples.mapInArrow(build_training_rows, _TRAINING_SCHEMA).union(priors)
    )
    n_rows, total_weight = training_df.agg(count("*"), F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=config.penalty / total_weight,
        elasticNetParam=0.6,
        standardization=False,
        maxIter=100,
        tol=1e-4,
    )
    model = estimator.fit(training_df.coalesce(n_rows // _ROWS_PER_TASK + 1))
    weights = model.coefficients.toArray()[: len(vocabulary)]
    return ToxicityModel(
        vocabulary[weights != 0], weights[weights != 0], model.intercept
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Scores depend only on the full, untruncated ``text``, so duplicate rows get the same score. Null
    text is treated as empty. Existing ``score`` and ``predicted`` columns are overwritten.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.scores(texts))
            for texts in slice_by_bytes(batches, _SLICE_BYTES)
        )

    scored_df = docs.withColumn("score", score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    text: str, config: TrainingConfig = TrainingConfig()
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (original, counterfactual) pairs for each sentence with an identity term."""
    category_by_term = {
        term: category for category in config.identity_terms for term in category
    }

    def swap_term(word: str, swap_index: int) -> str:
        alternatives = [term for term in category_by_term.get(word, ()) if term != word]
        return alternatives[swap_index % len(alternatives)] if alternatives else word

    for sentence in _SENTENCE.findall(text.lower()):
        if not category_by_term.keys().isdisjoint(_WORD.findall(sentence)):
            seed = zlib.crc32(sentence.encode())
            for i in range(seed, seed + config.swaps):
                yield sentence, _WORD.sub(
                    lambda match, i=i: swap_term(match[0], i), sentence
                )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", "toxic").distinct()
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select("toxic", "text").fillna("", "text").distinct()


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most strongly associated with the label, using the G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            features, counts = np.unique(
                distinct_per_row(*_extract_features(texts))[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "texts": counts,
                    "toxic": label * counts,
                }
            )

    def compute_g_term(observed: Column, class_rate: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * class_rate))
        ).otherwise(0)

    toxic_rate = examples.agg(avg("toxic")).scalar()
    counts = examples.mapInArrow(count_features, "feature long, texts long, toxic long")
    totals = counts.groupBy("feature").sum("texts", "toxic").toDF(*counts.columns)
    n_toxic = col("toxic")
    n_nontoxic = col("texts") - col("toxic")
    llr = compute_g_term(n_toxic, toxic_rate) + compute_g_term(
        n_nontoxic, 1 - toxic_rate
    )
    top_features = (
        totals.where(2 * llr >= _MIN_G_STATISTIC)
        .orderBy(llr.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            yield from (
                (label, chunk) for chunk in slice_by_bytes([texts], _SLICE_BYTES)
            )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all words and their stems, and each text's offset."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    words = Words.of(normalized, _IS_WORD_BYTE)
    hash_arrays = [
        words.hashes(),
        *(words.hashes(size) + np.uint64(size) for size in _STEM_BYTES),
    ]
    return np.stack(hash_arrays, axis=1).ravel(), words.offsets * len(hash_arrays)


def _find_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and vocabulary indices of matching features, sorted and deduplicated."""
    features, offsets = _extract_features(texts)
    vocab_indices = pc.index_in(features, pa.array(vocabulary))
    match_positions = pc.indices_nonzero(vocab_indices.is_valid()).cast(pa.int64())
    rows = np.searchsorted(offsets, match_positions, "right") - 1
    flat_indices = np.unique(
        rows * (len(vocabulary) + 1) + vocab_indices.drop_null().to_numpy()
    )
    return np.divmod(flat_indices, len(vocabulary) + 1)


def _build_example_rows(
    label: int, texts: pa.Array, vocabulary: np.ndarray, config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text, plus a one-hot row per feature weighted by its share of each text."""
    rows, columns = _find_known_features(texts, vocabulary)
    yield _rows(label, 1.0, len(texts), rows, columns, 1.0, len(vocabulary))
    weights = config.lone_features * np.bincount(columns, 1 / np.bincount(rows)[rows])
    nonzero = np.flatnonzero(weights)
    yield _rows(
        label,
        weights[nonzero],
        len(nonzero),
        np.arange(len(nonzero)),
        nonzero,
        1.0,
        len(vocabulary),
    )


def _build_counterfactual_rows(
    texts: pa.Array, vocabulary: np.ndarray, config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield training rows that penalise the logit difference within each counterfactual pair.

    Each pair's feature difference is emitted with both signs and both labels. The four losses sum
    to a smooth absolute value of the logit difference. An extra indicator feature, set only on
    these rows, cancels the intercept.
    """
    pattern = "|".join(
        re.escape(term) for category in config.identity_terms for term in category
    )
    identity_texts = texts.filter(
        pc.match_substring_regex(texts, pattern, ignore_case=True)
    )
    pairs = [
        pair
        for text in identity_texts.to_pylist()
        for pair in generate_counterfactuals(text, config)
    ]
    if not pairs:
        return
    n_columns = len(vocabulary) + 1
    original, swapped = (
        np.ravel_multi_index(
            _find_known_features(pa.array(sentences), vocabulary),
            (len(pairs), n_columns),
        )
        for sentences in zip(*pairs, strict=True)
    )
    flat_indices = np.union1d(
        np.setxor1d(original, swapped),
        np.arange(len(pairs)) * n_columns + len(vocabulary),
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    differences = np.where(np.isin(flat_indices, original), 1.0, -1.0)
    weight = config.pairing / (4 * config.swaps)
    for sign in (1, -1):
        values = np.where(columns == len(vocabulary), 1.0, sign * differences)
        for label in (0, 1):
            yield _rows(
                label, weight, len(pairs), rows, columns, values, len(vocabulary)
            )


def _rows(
    label: int,
    weight: np.ndarray | float,
    n_rows: int,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray | float,
    n_features: int,
) -> pa.RecordBatch:
    """Build a batch of ``n_rows`` training rows from sorted sparse entries in COO format."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    schema = to_arrow_schema(_TRAINING_SCHEMA)
    vector_fields = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, n_features + 1, np.int32),
        listed(columns.astype(np.int32), offsets),
        listed(np.ones(len(columns)) * values, offsets),
    ]
    features = pa.StructArray.from_arrays(vector_fields, VectorUDT.sqlType().names)
    columns = [np.full(n_rows, float(label)), np.full(n_rows, weight), features]
    return pa.record_batch(columns, names=schema.names).cast(schema)
