"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

Each defect has two logistic classifiers: one uses content features and the other metadata
features. In every round, both score all unlabelled documents in Spark, and each one's
high-confidence predictions supply pseudo-labels for the other. The views are calibrated on a
labelled holdout set, and a final regression on that set blends them into a single probability.

Defects are defined by conditions on the labels. The defaults are junk and toxic, and a document
is kept only if neither is likely.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_evaluated_once
from blotter.llm import logistic, views
from blotter.llm.arrays import to_list_array, flatten_lists
from blotter.llm.frames import (
    WORD_PATTERN,
    row_key,
    isolate_columns,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from blotter.llm.logistic import SparseRows
from blotter.operators.skew import salted_join

DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}
VIEWS = ("content", "metadata")

_COLUMNS = ("doc_id", "text", *views.METADATA_COLUMNS)
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training hyperparameters.

    Training collects at most `max_labelled` labelled documents, sampled by a seeded hash, plus
    about `pseudo_labels` more per round, view and defect. Pseudo-labels preserve the class balance
    of the true labels and require a calibrated probability of at least `confidence`.
    """

    max_labelled: int = 30_000
    lexicon_size: int = 8192
    rounds: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.97
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class _DefectClassifier:
    """The fitted model for one defect: per-view weights and calibrations, plus blend weights."""

    weights: list[np.ndarray]
    calibrations: list[np.ndarray]
    blend: np.ndarray

    def probabilities(self, features: list[SparseRows]) -> np.ndarray:
        """Return one probability column per view, followed by the blended probability."""
        calibrated = _calibrated_scores(features, self.weights, self.calibrations)
        blended = _with_bias(*calibrated) @ self.blend
        return logistic.sigmoid(np.column_stack([*calibrated, blended]))


@dataclass(frozen=True)
class QualityModel:
    """The model returned by `train`. `exchanged` holds the pseudo-label count for each round."""

    lexicon: list[str]
    judges: dict[str, _DefectClassifier | None]
    exchanged: list[int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `<defect>_probability` column for each defect, plus `score` and `kept`.

        `score` is 1 minus the highest defect probability, and `kept` is true when it is at least
        0.5. A defect has probability 0 if its training labels lacked positive or negative examples,
        or if the text is null or has no words. Null metadata is treated as a separate category.
        Every row is scored independently and in full, regardless of its id. Empty input returns an
        empty DataFrame.
        """
        df, restore = isolate_columns(docs, *_COLUMNS)
        features_df = with_columns_evaluated_once(
            df, {"metadata": views.metadata_view()}
        )
        predictions = _predict_probabilities(
            self.judges, views.content_view(self.lexicon), "metadata"
        )
        has_words = text_or_empty().rlike(WORD_PATTERN).cast("int")
        probability_columns = {
            f"{name}_probability": F.col("opinions")[index][len(VIEWS)] * has_words
            for index, name in enumerate(self.judges)
        }
        predictions_df = features_df.withColumn("opinions", predictions)
        scored_df = (
            with_columns_evaluated_once(predictions_df, {"opinions": F.col("opinions")})
            .withColumns(probability_columns)
            .withColumn("score", 1 - F.array_max(F.array(*probability_columns)))
            .withColumn("kept", F.col("score") >= 0.5)
        )
        return restore(scored_df, *probability_columns, "score", "kept")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that pass the quality threshold, unchanged."""
        df, restore = isolate_columns(docs, *_COLUMNS)
        return restore(self.score(df).filter("kept"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, str] = DEFECT_CONDITIONS,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Co-train a model on `docs`, which must have `doc_id`, `text`, `source`, `lang` and `n_chars`.

    `defects` maps names to SQL conditions on the columns of `labels`. A label applies only to
    defects whose condition is not null, and conflicting labels for a document resolve to negative.
    Labels with no matching document are ignored, and labelled documents are deduplicated by text.
    """
    df = isolate_columns(docs, *_COLUMNS)[0].select(*_COLUMNS)
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.array(*(F.min(F.expr(condition)) for condition in defects.values())).alias(
            "faults"
        )
    )
    sample_df = _sample_labelled(df, doc_labels_df, training)
    train_df = sample_df.filter("NOT calibrates")
    lexicon = views.select_discriminative_terms(
        train_df, len(defects), training.lexicon_size
    )
    view_columns = [
        views.content_view(lexicon).alias("content"),
        views.metadata_view().alias("metadata"),
    ]
    labelled = (
        sample_df.select("draw", "faults", "calibrates", *view_columns)
        .toArrow()
        .sort_by("draw")
    )

    feature_counts = (views.count_content_features(lexicon), views.N_METADATA_FEATURES)
    learners = [
        _Learner(labelled, index, feature_counts, training.penalty)
        for index in range(len(defects))
    ]
    classifiers = {name: learner.fit() for name, learner in zip(defects, learners)}
    pseudo_label_counts: list[int] = []
    if training.rounds and any(classifiers.values()):
        row_hash = F.xxhash64(F.lit(training.seed), row_key()).alias("draw")
        features_df = checkpoint_and_free_shuffles(
            df.select("doc_id", row_hash, *view_columns)
        )
        unlabelled_df = checkpoint_and_free_shuffles(
            salted_join(features_df, doc_labels_df, ["doc_id"], "left_anti")
        )
        for round_index in range(training.rounds):
            pseudo_labels = _sample_pseudo_labels(
                unlabelled_df, classifiers, learners, round_index, training
            )
            pseudo_label_counts.append(len(pseudo_labels))
            for learner in learners:
                learner.accept(pseudo_labels)
            classifiers = {
                name: learner.fit() for name, learner in zip(defects, learners)
            }
    return QualityModel(lexicon, classifiers, pseudo_label_counts)


def _sample_labelled(
    df: DataFrame, doc_labels_df: DataFrame, training: TrainingConfig
) -> DataFrame:
    seed = F.lit(training.seed)
    matched_df = doc_labels_df.join(df.select("doc_id").distinct(), "doc_id")
    sampled_df = matched_df.orderBy(F.xxhash64(seed, "doc_id")).limit(
        training.max_labelled
    )
    grouped_by_text = df.join(F.broadcast(sampled_df), "doc_id").groupBy(
        F.xxhash64(seed, text_or_empty()).alias("draw")
    )
    return checkpoint_and_free_shuffles(
        grouped_by_text.agg(F.min(F.struct(*_COLUMNS, "faults")).alias("first")).select(
            "draw",
            "first.*",
            (F.col("draw") % _CALIBRATION_MODULUS == 0).alias("calibrates"),
        )
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: dict[str, _DefectClassifier | None],
    learners: list["_Learner"],
    round_index: int,
    training: TrainingConfig,
) -> pa.Table:
    """Return a seeded sample of confident predictions, stratified by defect, view and label."""
    priors = F.lit([learner.prior for learner in learners])
    confident_df = (
        unlabelled_df.select(
            "*",
            F.posexplode(_predict_probabilities(classifiers, *VIEWS)).alias(
                "fault", "opinion"
            ),
        )
        .select(
            "*",
            F.posexplode(F.slice("opinion", 1, len(VIEWS))).alias(
                "view", "probability"
            ),
        )
        .withColumn("prior", priors[F.col("fault")])
        .filter(
            f"prior > 0 AND greatest(probability, 1 - probability) >= {training.confidence}"
        )
        .withColumn("label", F.col("probability") > 0.5)
    )
    strata_keys = ["fault", "view", "label", "prior"]
    target_count = F.expr(f"{training.pseudo_labels} * if(label, prior, 1 - prior)")
    rates_df = (
        confident_df.groupBy(strata_keys)
        .count()
        .select(*strata_keys, (target_count / F.col("count")).alias("rate"))
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("draw", "fault", "view", F.lit(round_index)), 1)
        / 2.0**63
    )
    sampled_df = confident_df.join(F.broadcast(rates_df), strata_keys).filter(
        uniform_hash < F.col("rate")
    )
    return (
        sampled_df.select("draw", "fault", "view", "label", *VIEWS).distinct().toArrow()
    )


class _Learner:
    """Co-training state for one defect, with a separate training set for each view."""

    def __init__(
        self,
        labelled: pa.Table,
        defect_index: int,
        feature_counts: tuple[int, ...],
        penalty: float,
    ):
        with_label = labelled.append_column(
            "label", pc.list_element(labelled["faults"], defect_index)
        )
        with_label = with_label.filter(with_label["label"].is_valid())
        examples = with_label.select(["draw", "label", *VIEWS])
        self._fault, self._penalty = defect_index, penalty
        self._examples = [examples.filter(pc.invert(with_label["calibrates"]))] * len(
            VIEWS
        )
        self._held_back = examples.filter(with_label["calibrates"])
        if len(self._held_back["label"].unique()) < 2:
            self._held_back = examples
        self._weights = [np.zeros(n_features) for n_features in feature_counts]
        self._is_learnable = len(self._examples[0]["label"].unique()) == 2
        self.prior = pc.mean(with_label["label"]).as_py() if self._is_learnable else 0.0

    def accept(self, pseudo_labels: pa.Table) -> None:
        """Add each view's pseudo-labels to the other's training set, skipping existing rows."""
        for view, examples in enumerate(self._examples):
            is_new = ~pc.field("draw").isin(examples["draw"].combine_chunks())
            should_add = (
                (pc.field("fault") == self._fault) & (pc.field("view") != view) & is_new
            )
            new_examples = (
                pseudo_labels.filter(should_add)
                .select(examples.column_names)
                .sort_by("draw")
            )
            self._examples[view] = pa.concat_tables(
                [examples, new_examples.cast(examples.schema)]
            )

    def fit(self) -> _DefectClassifier | None:
        """Refit both views, then calibrate and blend them with Platt scaling."""
        if not self._is_learnable:
            return None
        self._weights = [
            logistic.fit(
                _to_sparse_rows(examples[view]),
                examples["label"].to_numpy(),
                initial_weights,
                self._penalty,
            )
            for view, examples, initial_weights in zip(
                VIEWS, self._examples, self._weights
            )
        ]
        labels = self._held_back["label"].to_numpy()
        smoothed_labels = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )

        def fit_platt(*scores: np.ndarray) -> np.ndarray:
            matrix = SparseRows.of_dense(_with_bias(*scores))
            return logistic.fit(
                matrix, smoothed_labels, np.zeros(len(scores) + 1), self._penalty
            )

        features = [_to_sparse_rows(self._held_back[view]) for view in VIEWS]
        calibrations = [fit_platt(f.times(w)) for f, w in zip(features, self._weights)]
        blend = fit_platt(*_calibrated_scores(features, self._weights, calibrations))
        return _DefectClassifier(self._weights, calibrations, blend)


def _predict_probabilities(
    classifiers: dict[str, _DefectClassifier | None], *view_columns: Column | str
) -> Column:
    """Return each defect's per-view probabilities, followed by its blended probability."""

    @F.arrow_udf("array<array<double>>")
    def predict_batch(content: pa.Array, metadata: pa.Array) -> pa.Array:
        features = [_to_sparse_rows(content), _to_sparse_rows(metadata)]
        shape = (len(content), len(VIEWS) + 1)
        predictions = [
            clf.probabilities(features) if clf else np.zeros(shape)
            for clf in classifiers.values()
        ]
        per_defect = to_list_array(
            np.hstack(predictions).ravel(),
            np.full(shape[0] * len(predictions), shape[1]),
        )
        return to_list_array(per_defect, np.full(shape[0], len(predictions)))

    return predict_batch(*view_columns)


def _to_sparse_rows(feature_lists: pa.Array | pa.ChunkedArray) -> SparseRows:
    features, counts = flatten_lists(feature_lists)
    return SparseRows(len(counts), np.repeat(np.arange(len(counts)), counts), features)


def _with_bias(*scores: np.ndarray) -> np.ndarray:
    return np.column_stack([*scores, np.ones(len(scores[0]))])


def _calibrated_scores(
    features: list[SparseRows],
    weights: list[np.ndarray],
    calibrations: list[np.ndarray],
) -> list[np.ndarray]:
    return [
        _with_bias(f.times(w)) @ c for f, w, c in zip(features, weights, calibrations)
    ]
