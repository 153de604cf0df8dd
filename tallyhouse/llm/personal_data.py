"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Candidate generators produce overlapping spans (see ``span_candidates``). Candidates that match a
strict format and pass validation are *base* spans and are always accepted. The rest, such as a
spelled-out address, a local phone number or a mistyped card, are scored by boosted trees on format
and context features. The margin is calibrated to a probability and compared with a per-kind
threshold.

The trees are compiled into one SQL expression, so no Python runs on the executors.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    decode,
    desc,
    encode,
    exp,
    expr,
    greatest,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import (
    DOC_KEY,
    doc_key,
    select_with_barrier,
    sample_by_hash,
    join_doc_results,
)
from tallyhouse.llm.span_candidates import (
    KINDS,
    generate_candidate_spans,
    span_features,
)
from tallyhouse.llm.trees import Tree, fit_boosted, sigmoid
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with boosted ``trees``, Platt scaling parameters and per-kind thresholds."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self) -> Column:
        """That a proposed span is personal data."""
        feature_names = list(span_features())
        leaf_values = array(*[expr(tree.sql(feature_names)) for tree in self.trees])
        margin = aggregate(leaf_values, lit(0.0), lambda acc, x: acc + x)
        return 1 / (1 + exp(-(margin * self.slope + self.intercept)))

    def threshold(self) -> Column:
        """Return the minimum probability for redacting a span, looked up by its ``kind``."""
        entries = [lit(item) for entry in self.thresholds.items() for item in entry]
        return create_map(*entries)[col("kind")]


def fit_span_model(
    labelled_docs: DataFrame,
    min_precision: float = 0.95,
    max_candidates: int = 30_000,
    trees: int = 50,
    depth: int = 5,
) -> SpanModel:
    """Learn from documents whose ``spans`` list their personal data as (kind, start, end).

    A proposed span is right if it is listed exactly; null ``spans`` mean not labelled. At most
    ``max_candidates`` are used, picked by hash. Those of a quarter of the documents are kept from
    the trees, to calibrate them and to find each kind's lowest threshold that gives
    ``min_precision``. For a kind that has no such threshold, the model adds no spans.
    """
    labelled_docs = labelled_docs.filter(col("spans").isNotNull())
    ground_truth = labelled_docs.select(*doc_key(), inline("spans")).distinct()
    join_keys = [*DOC_KEY, "kind", "start", "end"]
    candidates = generate_candidate_spans(labelled_docs).join(
        ground_truth.withColumn("is_right", lit(True)), join_keys, "left"
    )
    feature_names = list(span_features())
    examples = materialize(
        candidates.select(
            *join_keys, "is_right", array(*feature_names).alias("features")
        )
    )
    rows = sample_by_hash(examples, max_candidates).orderBy("draw").take(max_candidates)

    features = np.array([row.features for row in rows], np.float64).reshape(
        -1, len(feature_names)
    )
    labels = np.array([bool(row.is_right) for row in rows], bool)
    is_held_out = np.array([row.doc_digest % 4 == 0 for row in rows], bool)
    fitted_trees = fit_boosted(
        features[~is_held_out], labels[~is_held_out], trees, depth
    )

    features, labels = features[is_held_out], labels[is_held_out]
    margins = sum(tree.predict(features) for tree in fitted_trees)
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = {
        kind: features[:, feature_names.index(f"is_{kind}")] > 0 for kind in KINDS
    }
    thresholds = {
        kind: find_precision_threshold(probabilities[mask], labels[mask], min_precision)
        for kind, mask in kind_masks.items()
    }
    return SpanModel(fitted_trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans``, sorted by start offset, for every row.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind``, ``is_base`` and a
    ``probability``. All base spans are kept, even if they overlap. A span selected by the model is
    added unless another span contains it. Ties between spans with the same offsets are broken by
    highest probability, then by kind name.

    Null or empty texts have no spans, and duplicate rows get the same result. Long texts are not
    truncated, null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    doc_spans = lookup_join(
        docs.select("doc_id", *doc_key()), _select_spans(docs, model), DOC_KEY
    )
    return doc_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each ``find_personal_data`` span with its kind's placeholder, e.g. ``[EMAIL]``."""
    # UTF-32 uses four bytes per code point, so slicing at an offset avoids scanning from the start.
    utf32_text = when(col("spans").isNotNull(), encode("doc.text", "UTF-32")).alias(
        "wide"
    )
    docs_with_spans = select_with_barrier(
        join_doc_results(docs, _select_spans(docs, model)),
        "doc",
        "outermost",
        utf32_text,
    )
    spans = col("outermost")

    def slice_text(start: Column, end: Column) -> Column:
        slice_bytes = substring(
            "wide", 4 * start + 1, 4 * greatest(end - start, lit(0))
        )
        # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
        return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

    def build_redacted_segment(span: Column, prev_end: Column) -> Column:
        placeholder = concat(lit("["), upper(span.kind), lit("]"))
        end = coalesce(span.start, length("doc.text"))
        return concat_ws("", slice_text(prev_end, end), placeholder)

    segments = zip_with(spans, array_prepend(spans["end"], 0), build_redacted_segment)
    redacted_text = coalesce(array_join(segments, ""), "doc.text")
    return docs_with_spans.select(
        col("doc").withField("text", redacted_text).alias("doc")
    ).select("doc.*")


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold in [0.5, 0.99] that meets ``min_precision``, else infinity."""
    for threshold in np.linspace(0.5, 0.99, 50):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")


def _select_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the accepted ``spans`` and their ``outermost`` subset per ``DOC_KEY`` that has any."""
    span_fields = ["start", "end", "kind", "is_base"]
    probability = model.probability().alias("probability")
    scored = select_with_barrier(
        generate_candidate_spans(docs), *DOC_KEY, *span_fields, probability
    )
    sort_order = ["start", desc("end"), desc("is_base"), desc("probability"), "kind"]
    doc_window = Window.partitionBy(*DOC_KEY).orderBy(*sort_order)
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_outermost = col("end") > coalesce(F.max("end").over(preceding_window), lit(0))
    span = struct(*span_fields, "probability")
    return materialize(
        scored.filter(col("is_base") | (col("probability") >= model.threshold()))
        .withColumn("is_outermost", is_outermost)
        .filter("is_base OR is_outermost")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(span)).alias("spans"),
            sort_array(collect_list(when(col("is_outermost"), span))).alias(
                "outermost"
            ),
        )
    )
