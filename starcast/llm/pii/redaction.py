"""Detect PII spans and redact them from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from starcast.llm.documents import text_or_empty
from starcast.llm.expressions import let, prefix_scan
from starcast.llm.pii.candidates import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    features,
    is_valid,
    find_pii_candidates,
)
from starcast.llm.pii.model import SpanModel


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` array (`kind`, `start`, `end`, `certain`, `probability`), sorted by start.

    Offsets are 0-based code point positions, and `end` is exclusive. Valid strict matches are
    marked `certain` and always kept. A candidate accepted by the model is added unless another span
    fully contains it, so spans may still partially overlap. Null or empty texts have no spans. Rows
    are processed independently, so duplicate rows and null ids need no special handling. Texts are
    never truncated. An existing `spans` column is overwritten, other columns pass through, and
    empty input gives an empty result.
    """
    return _with_field(_select_spans(docs, model), "spans", col("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a tag such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's tag. A null text stays null.
    """
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
    return _with_field(_select_spans(docs, model), "text", redacted)


def _with_field(nested_df: DataFrame, name: str, value: Column) -> DataFrame:
    return nested_df.select(inline(array(col("row").withField(name, value))))


def _select_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input row as a `row` struct alongside its detected `spans`."""

    def to_sort_key(span: Column, certain: bool, probability: Column) -> Column:
        """Build a struct that sorts by start, then longest first, then most confident first."""
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("back"),
            lit(not certain).alias("proposed"),
            (-probability).alias("doubt"),
            span["kind"].alias("kind"),
        )

    def extract_features(span: Column) -> Column:
        return struct(*(column.alias(name) for name, column in features(span).items()))

    def drop_contained_candidates(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: ~s["proposed"]
                | (-s["back"] > _max_end_before(max_ends, i)),
            )

        return let(
            prefix_scan(transform(spans, lambda span: -span["back"]), greatest),
            filter_spans,
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            (-span["back"]).alias("end"),
            (~span["proposed"]).alias("certain"),
            (-span["doubt"]).alias("probability"),
        )

    candidates = docs.select(
        struct("*").alias("row"),
        F.filter(
            find_pii_candidates(text_or_empty(), STRICT_GENERATORS), is_valid
        ).alias("valid"),
        find_pii_candidates(text_or_empty(), LOOSE_GENERATORS).alias("proposed"),
    ).withColumn("described", transform("proposed", extract_features))
    certain = transform("valid", lambda span: to_sort_key(span, True, lit(1.0)))
    scored = zip_with(
        "proposed",
        model.probabilities("described"),
        lambda span, p: to_sort_key(span, False, p),
    )
    accepted = F.filter(
        scored, lambda span: -span["doubt"] >= model.threshold(span["kind"])
    )
    selected = let(sort_array(concat(certain, accepted)), drop_contained_candidates)
    return candidates.select("row", transform(selected, to_output_span).alias("spans"))


def _max_end_before(max_ends: Column, index: Column) -> Column:
    """Return the largest end offset of the spans before `index`, given the running maximum."""
    return coalesce(get(max_ends, index - 1), lit(0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text` with their tags.

    Slicing UTF-8 by code point scans from the start of the string, so slicing is done in UTF-32.
    """

    def build_redacted_text(bindings: Column) -> Column:
        utf32_text = bindings["wide"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32_text.substr(4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            prev_end = _max_end_before(max_ends, index)
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_gap_and_tag), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        struct(encode(text, "UTF-32").alias("wide"), max_ends.alias("reach")),
        build_redacted_text,
    )
