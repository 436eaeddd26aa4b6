"""Secret scanning for text, with a random forest to filter out false positives.

A broad regex extracts candidates. Their features are length, character class transitions,
dictionary coverage, document path and surrounding words. The forest is trained with Spark ML and
evaluated as a SQL expression over each row's candidates, so the scan runs entirely in the JVM and
needs no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from sondeline.functions.barrier import let_bind
from sondeline.llm.frames import (
    prepare_for_udf,
    hash_sample,
    to_valid_utf8,
    with_fields,
)
from sondeline.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARACTERS,
    features,
)
from sondeline.workspace import staging_folder

MASK = "[SECRET]"

_NODES_SCHEMA = (
    "array<struct<feature: int, cut: double, low: int, high: int, share: double>>"
)


@dataclass(frozen=True)
class SecretForest:
    """A flattened random forest. Each leaf points to itself and stores its secret probability."""

    nodes: tuple[dict, ...]
    roots: tuple[int, ...]
    depth: int
    dictionary: tuple[str, ...]

    def probability(self, values: Column) -> Column:
        """Return the secret probability for a feature array, averaged over all trees."""
        nodes = from_json(lit(json.dumps(self.nodes)), _NODES_SCHEMA)
        levels = array_repeat(lit(0), self.depth)

        def predict_tree(root: Column, feature_values: Column) -> Column:
            def descend(node_idx: Column, _: Column) -> Column:
                node = nodes[node_idx]
                return when(
                    feature_values[node.feature] <= node.cut, node.low
                ).otherwise(node.high)

            return nodes[aggregate(levels, root, descend)].share

        def sum_predictions(feature_values: Column) -> Column:
            roots = lit(list(self.roots))
            return aggregate(
                roots,
                lit(0.0),
                lambda acc, root: acc + predict_tree(root, feature_values),
            )

        return let_bind(values, sum_predictions) / len(self.roots)


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    max_findings: int = 20_000,
    trees: int = 24,
    depth: int = 12,
) -> SecretForest:
    """Train a forest on rows of ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    Use ``list_candidates`` to produce rows for labelling. ``dictionary`` lists common words.
    Training uses a hash-based sample of at most ``max_findings`` distinct rows and ignores
    unlabelled rows. Raises ``ValueError`` if there are no labelled rows.
    """
    dictionary = tuple(sorted({word.lower() for word in dictionary if word.isalpha()}))
    input_cols = [
        to_valid_utf8(name).alias(name)
        for name in ("path", "before", "candidate", "after")
    ]
    labelled_df = findings.select(
        *input_cols, col("is_secret").cast("double").alias("label")
    ).dropna()
    feature_values = features(*map(col, labelled_df.columns[:4]), dictionary)
    with staging_folder(findings.sparkSession, "forest") as folder:
        sample_df = hash_sample(labelled_df, max_findings).select(
            "label", feature_values.alias("values")
        )
        sample_df.write.parquet(f"{folder.path}/sample")
        sample_df = findings.sparkSession.read.parquet(f"{folder.path}/sample")
        if sample_df.isEmpty():
            raise ValueError("There are no labelled findings to learn from.")
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
        )
        model = classifier.fit(
            sample_df.withColumn("features", array_to_vector("values"))
        )
        nodes, roots = _flatten_forest(
            findings.sparkSession, model, f"{folder.path}/model"
        )
    return SecretForest(nodes, roots, depth, dictionary)


def list_candidates(
    docs: DataFrame, *, path: str = "source", text: str = "text"
) -> DataFrame:
    """Return one row per candidate to label: ``path``, ``before``, ``candidate`` and ``after``."""
    candidates = let_bind(
        _split_on_candidates(to_valid_utf8(text)), _candidates_with_context
    )
    candidates_df = docs.select(to_valid_utf8(path).alias("path"), inline(candidates))
    return candidates_df.select("path", "before", "candidate", "after")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    threshold: float = 0.5,
    path: str = "source",
    text: str = "text",
) -> DataFrame:
    """Scan for secrets, adding ``n_candidates``, ``secrets`` and the ``redacted`` text.

    Each secret has ``start`` and ``end`` offsets in code points, and a ``probability`` greater than
    or equal to ``threshold``. Texts are never truncated. Null or empty texts have no candidates and
    are returned unchanged, and a null path is treated as an ordinary path. Duplicate rows get
    identical results, input columns are preserved unless an output column has the same name, and
    empty input returns no rows.
    """

    def score_candidate(finding: Column) -> Column:
        input_cols = (
            to_valid_utf8(path),
            finding.before,
            finding.candidate,
            finding.after,
        )
        return struct(
            (finding.end - length(finding.candidate)).alias("start"),
            finding.end.alias("end"),
            forest.probability(features(*input_cols, forest.dictionary)).alias(
                "probability"
            ),
        )

    def build_result(cut: Column, predictions: Column) -> Column:
        def redact_segment(candidate: Column, i: Column) -> Column:
            masked = when(predictions[i].probability >= threshold, MASK).otherwise(
                candidate
            )
            return concat(masked, cut.gaps[i + 1])

        redacted = concat(
            cut.gaps[0], array_join(transform(cut.candidates, redact_segment), "")
        )
        return struct(
            size(predictions).alias("n_candidates"),
            F.filter(
                predictions, lambda prediction: prediction.probability >= threshold
            ).alias("secrets"),
            when(size(predictions) > 0, redacted)
            .otherwise(col(text))
            .alias("redacted"),
        )

    def scan_document(cut: Column) -> Column:
        return let_bind(
            transform(_candidates_with_context(cut), score_candidate),
            lambda predictions: build_result(cut, predictions),
        )

    return with_fields(
        prepare_for_udf(docs),
        let_bind(_split_on_candidates(to_valid_utf8(text)), scan_document),
    )


def _split_on_candidates(text: Column) -> Column:
    """Split text into ``candidates`` and the ``gaps`` around them (null without candidates)."""

    def with_gaps(candidates: Column) -> Column:
        gaps = when(size(candidates) > 0, split(text, CANDIDATE_PATTERN))
        return struct(candidates.alias("candidates"), gaps.alias("gaps"))

    return let_bind(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), with_gaps)


def _candidates_with_context(cut: Column) -> Column:
    """Return each candidate with its ``before`` and ``after`` context and its ``end`` offset."""

    def tail(text: Column) -> Column:
        return right(text, lit(CONTEXT_CHARACTERS))

    def with_context(end: Column, i: Column) -> Column:
        # Include the previous candidate, since the keyword before a secret may itself have matched.
        preceding_text = concat_ws("", get(cut.candidates, i - 1), tail(cut.gaps[i]))
        return struct(
            tail(preceding_text).alias("before"),
            cut.candidates[i].alias("candidate"),
            left(cut.gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            end.alias("end"),
        )

    segment_lengths = transform(
        cut.candidates, lambda candidate, i: length(cut.gaps[i]) + length(candidate)
    )
    return transform(let_bind(segment_lengths, _prefix_sums), with_context)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, which avoids copying the array per element."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - shift), lit(0)))

    return aggregate(
        sequence(lit(0), floor(log2(size(values) + 1))), values, add_shifted
    )


def _flatten_forest(
    spark: SparkSession, model: RandomForestClassificationModel, model_dir: str
) -> tuple[tuple[dict, ...], tuple[int, ...]]:
    """Save a fitted Spark ML forest and read its nodes and root indices from the Parquet data."""
    model.save(model_dir)
    node_rows = (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").collect()
    )
    node_rows.sort(key=lambda node: (node.treeID, node.id))
    node_indices = {
        (node.treeID, node.id): node_idx for node_idx, node in enumerate(node_rows)
    }
    nodes = tuple(
        {
            "feature": max(node.split.featureIndex, 0),
            "cut": sum(node.split.leftCategoriesOrThreshold, 0.0),
            "low": node_indices.get((node.treeID, node.leftChild), node_idx),
            "high": node_indices.get((node.treeID, node.rightChild), node_idx),
            "share": sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1),
        }
        for node_idx, node in enumerate(node_rows)
    )
    return nodes, tuple(
        node_idx for (_, node_id), node_idx in node_indices.items() if node_id == 0
    )
