"""Detect PII by classifying candidate spans with gradient-boosted trees.

MLlib fits the trees and an isotonic regression that calibrates their margins to probabilities. A
held-out split is then used to pick the lowest threshold per PII kind that meets a target precision.
The fitted detector is a few small arrays, so a corpus is scanned in one pass without a shuffle.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import pii_candidates as candidates
from panelcast.llm.documents import text_key, sanitized_text
from panelcast.llm.spans import Span, filter_uncovered_spans
from panelcast.llm.tasks import map_slices
from panelcast.sources import files
from panelcast.sources.scratch import create_temp_path, materialize_parquet

_LABELLED_SCHEMA = "part long, kind string, values array<double>, label double"
_LABELLED_ARROW_TYPE = pa.struct(
    {
        "part": pa.int64(),
        "kind": pa.string(),
        "values": pa.list_(pa.float64()),
        "label": pa.float64(),
    }
)
_CANDIDATE_BATCH_SIZE = 8192
_MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted tree ensemble stored as flat node arrays. A leaf's children both point to itself."""

    roots: np.ndarray
    features: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> Self:
        """Build the ensemble by saving the MLlib model and reading back its node table."""
        model_dir = create_temp_path(spark, "trees")
        model.save(model_dir)
        nodes_df = spark.read.parquet(files.join_path(model_dir, "data")).selectExpr(
            "treeID AS tree",
            "nodeData.*",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS limit",
        )
        nodes = (
            nodes_df.toArrow()
            .sort_by([("tree", "ascending"), ("id", "ascending")])
            .to_pandas()
        )
        roots = np.flatnonzero(nodes["id"] == 0)
        children = nodes[["leftChild", "rightChild"]].to_numpy()
        node_ids = nodes[["id"]].to_numpy()
        return cls(
            roots,
            nodes["feature"].to_numpy(),
            nodes["limit"].to_numpy(),
            roots[nodes["tree"], None] + np.where(children < 0, node_ids, children),
            nodes["prediction"].to_numpy() * np.array(model.treeWeights)[nodes["tree"]],
            model.getMaxDepth(),
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted sum of tree predictions for each row of features."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.features[nodes], 1)
                > self.limits[nodes]
            )
            nodes = self.children[nodes, goes_right.astype(np.intp)]
        return self.values[nodes].sum(axis=1)


@dataclass(frozen=True)
class PiiScanner:
    """A PII scanner for `spans.find_spans` and `spans.redact`; see those for edge-case handling.

    Rule-based matches are always kept. Candidates that meet the threshold for their kind are added
    in descending order of probability, then length, if they include text not already covered.
    """

    trees: TreeEnsemble
    margins: np.ndarray
    chances: np.ndarray
    thresholds: Mapping[str, float]

    hint = candidates.PREFILTER_PATTERN
    kinds = candidates.KINDS

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        precision: float = 0.98,
        trees: int = 20,
        max_depth: int = 6,
    ) -> Self:
        """Train on texts labelled with ground-truth `spans`, each with `kind`, `start` and `end`.

        Texts are split by hash: 60% for training, 20% for calibration and 20% for threshold tuning.
        A kind that never reaches `precision` in tuning falls back to rule-based matching. Null
        texts and spans are treated as empty. Duplicate examples are kept and share a split.
        """
        texts = examples.select(sanitized_text().alias("text"), "spans", text_key())
        labelled = materialize_parquet(
            map_slices(texts, _label_candidates, _LABELLED_SCHEMA), "labelled-spans"
        )
        if (
            labelled.select(F.greatest("part", F.lit(2)), "label").distinct().count()
            < 6
        ):
            raise ValueError(
                "Too few examples: each part needs true and false candidates"
            )
        labelled = labelled.withColumn("features", array_to_vector(F.col("values")))

        classifier = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=1
        )
        model = classifier.fit(labelled.where("part < 3"))
        holdout = model.transform(labelled.where("part >= 3"))
        margin = vector_to_array(F.col("rawPrediction"))[1].alias("margin")
        holdout = materialize_parquet(
            holdout.select("part", "kind", "label", margin), "span-margins"
        )
        calibrator = IsotonicRegression(featuresCol="margin", predictionCol="chance")
        calibration_model = calibrator.fit(holdout.where("part = 3"))
        return cls(
            TreeEnsemble.of(examples.sparkSession, model),
            calibration_model.boundaries.toArray(),
            calibration_model.predictions.toArray(),
            _calibrate_thresholds(
                calibration_model.transform(holdout.where("part = 4")), precision
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector as a single JSON file on any file system Spark can access."""
        payload = {"features": candidates.FEATURES, **asdict(self)}
        files.write_text(spark, path, json.dumps(payload, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved detector. Raise ValueError if it was fitted on a different feature set."""
        files.require_input(spark, path, "the personal-data detector")
        payload = json.loads(files.read_text(spark, path))
        if tuple(payload["features"]) != candidates.FEATURES:
            raise ValueError(f"The detector at {path} has other features; fit it again")
        depth = payload["trees"].pop("depth")
        nodes = {name: np.array(values) for name, values in payload["trees"].items()}
        calibration_curve = np.array([payload["margins"], payload["chances"]])
        return cls(
            TreeEnsemble(**nodes, depth=depth),
            *calibration_curve,
            payload["thresholds"],
        )

    def with_thresholds(self, **thresholds: float) -> Self:
        """Return a copy with the probability thresholds overridden for the given kinds."""
        return replace(self, thresholds={**self.thresholds, **thresholds})

    def judge(self, texts: Sequence[str]) -> Iterator[tuple[int, Span, float]]:
        """Yield (text index, span, PII probability) for every candidate."""
        candidate_spans = (
            (i, span)
            for i, text in enumerate(texts)
            for span in candidates.generate_candidates(text)
        )
        for batch in batched(candidate_spans, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [candidates.extract_features(texts[i], span) for i, span in batch],
                np.float64,
            )
            probs = np.interp(self.trees.margins(features), self.margins, self.chances)
            yield from (
                (i, span, prob) for (i, span), prob in zip(batch, probs.tolist())
            )

    def scan(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans detected in each text."""
        above_threshold = [[] for _ in texts]
        for text_idx, span, prob in self.judge(texts):
            if prob >= self.thresholds.get(span.kind, np.inf):
                above_threshold[text_idx].append((-prob, span.start - span.end, span))
        detected = [candidates.rule_spans(text) for text in texts]
        for text, spans, scored in zip(texts, detected, above_threshold):
            spans += filter_uncovered_spans(
                text, spans, (entry[-1] for entry in sorted(scored))
            )
        return detected


def _label_candidates(examples: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for example in examples.to_pylist():
        text = example["text"]
        fold = example["text_key"] % 5
        true_spans = {
            Span(s["kind"], s["start"], s["end"]) for s in example["spans"] or () if s
        }
        for span in candidates.generate_candidates(text):
            features = list(map(float, candidates.extract_features(text, span)))
            rows.append((fold, span.kind, features, float(span in true_spans)))
    return pa.RecordBatch.from_struct_array(pa.array(rows, _LABELLED_ARROW_TYPE))


def _calibrate_thresholds(calibrated: DataFrame, precision: float) -> dict[str, float]:
    """Return the lowest probability threshold (at least 0.5) that meets `precision`, per kind."""
    prob_bin = (F.floor(F.col("chance") * 1000) / 1000).alias("level")
    histogram = calibrated.where(F.col("chance") >= _MIN_PROBABILITY).groupBy(
        "kind", prob_bin
    )
    histogram = histogram.agg(
        F.sum("label").alias("hits"), F.count("*").alias("offers")
    )
    window = Window.partitionBy("kind").orderBy(F.desc("level"))
    meets_precision = F.sum("hits").over(window) >= precision * F.sum("offers").over(
        window
    )
    # Any threshold down to the next bin selects the same candidates, so use the midpoint.
    midpoint = (F.col("level") + F.lead("level", 1, _MIN_PROBABILITY).over(window)) / 2
    thresholds = histogram.select(
        "kind", midpoint.alias("threshold"), meets_precision.alias("reached")
    )
    return dict(thresholds.where("reached").groupBy("kind").min("threshold").collect())
