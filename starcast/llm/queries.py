"""Queries that apply the corpus operators to full tables, as functions of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starcast.llm.chat import format_chats
from starcast.llm.decontamination import flag_leaks
from starcast.llm.documents import text_or_empty
from starcast.llm.extraction import extract_text
from starcast.llm.languages import fit_language_model
from starcast.llm.mixing import assign_cyclic_weights, plan_mix
from starcast.llm.neighbours import nearest_neighbours
from starcast.llm.pii import find_personal_data, fit_span_model, synthetic_examples
from starcast.llm.pii.candidates import PII_KINDS, STRICT_GENERATORS
from starcast.llm.quality import fit_quality_model
from starcast.llm.sharding import shard_for_key, write_shards
from starcast.llm.simhash import PigeonringFilter, group_near_duplicates
from starcast.llm.stages import PRODUCTION_SETTINGS, tokenize
from starcast.llm.tables import Corpus
from starcast.sources.scratch import scratch_path

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document.

    The per-kind counts and `base_sha256` cover only strict pattern matches. `spans` lists those
    and the `n_added` spans found by the model as `kind:start:end`, sorted by kind and then start.
    """
    model = fit_span_model(synthetic_examples(spark))
    pii_df = find_personal_data(
        Corpus(spark, data_dir).documents.select("doc_id", "text"), model
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(strict_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            label = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            kind_index = array_position(lit(list(PII_KINDS)), span["kind"])
            return struct(kind_index, span["start"], span["end"], label)

        return array_join(
            sort_array(transform(spans, to_sortable_struct))["label"], ","
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(generator.kind) for generator in STRICT_GENERATORS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(strict_spans)).cast("long").alias("n_added"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector id, excluding itself."""
    vectors = Corpus(spark, data_dir).embeddings
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `quality_score` and `keep` flag from a weakly supervised model."""
    docs = Corpus(spark, data_dir).documents
    return (
        fit_quality_model(docs).classify(docs).select("doc_id", "quality_score", "keep")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    corpus = Corpus(spark, data_dir)
    settings = {
        "shingle_words": PRODUCTION_SETTINGS.leak_words,
        "threshold": PRODUCTION_SETTINGS.leak_threshold,
    }
    return flag_leaks(corpus.documents, corpus.benchmark, **settings)


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards, read them back and return per-document metadata.

    `size` is the text's UTF-8 byte length plus 8 bytes for the id. `grown_shard` is the document's
    shard after resharding to 25 shards.
    """
    docs = Corpus(spark, data_dir).documents
    sharded = write_shards(docs, output or scratch_path(spark, "shards"), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (`taken`), with source weights cycling through 1, 2, 3."""
    docs = Corpus(spark, data_dir).documents
    weights = assign_cyclic_weights(docs, PRODUCTION_SETTINGS.source_weights)
    plan = plan_mix(
        docs, weights, PRODUCTION_SETTINGS.budget, PRODUCTION_SETTINGS.max_epochs
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 3.
    """
    docs = Corpus(spark, data_dir).documents
    ring_filter = PigeonringFilter(PRODUCTION_SETTINGS.simhash_distance)
    groups = group_near_duplicates(docs, PRODUCTION_SETTINGS.simhash_words, ring_filter)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards and return each document's location, length and checksum."""
    return tokenize(spark, Corpus(spark, data_dir).documents, data_dir, output=output)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main `text` of each web page, with its length in code points."""
    pages = extract_text(Corpus(spark, data_dir).pages)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML after a minimum-cost repair, and report the edits made."""
    return format_chats(Corpus(spark, data_dir).conversations)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third of them from training."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text", "lang")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )
