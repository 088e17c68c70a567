"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of character n-grams. Each language's
texts are clustered so that different scripts, registers and very short texts get their own
centroids. A text is assigned the language of the centroid with the highest cosine similarity.

Even a text in an unseen language has a nearest centroid, so the model also learns how far its
training texts are from their nearest centroid, and rejects texts well beyond that distance. Short
texts are far from every centroid, so this rejection radius is learned per length band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    inline,
    make_valid_utf8,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from starcast.llm.clustering import find_nearest_centroid, spherical_kmeans
from starcast.llm.documents import text_or_empty
from starcast.llm.ngrams import NgramHasher, SparseVector
from starcast.operators import arrays
from starcast.operators.ranking import top_per_group
from starcast.sources.scratch import materialise, materialise_with_aggregates
from starcast.sources.store import Store

UNDETERMINED_LANGUAGE = "und"
# Vectors are reduced to this many dimensions by signed feature hashing before clustering.
SKETCH_WIDTH = 2048
# Weights are summed as integer multiples of this unit, so the sum is independent of order.
WEIGHT_UNIT = 2.0**-32
# A text's length band is the bit length of its distinct n-gram count.
NUM_BANDS = 24
# A band with fewer texts than this has its radius interpolated from neighbouring bands.
MIN_BAND_SIZE = 10

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "rejected": pa.bool_(),
        "band": pa.int32(),
    }
)
_SAMPLE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "ticket": pa.int64(),
        "slot": pa.list_(pa.int32()),
        "weight": pa.list_(pa.float32()),
        "sketch": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class TfidfVectorizer:
    """Converts texts to unit vectors using each hash slot's inverse document frequency, `idf`."""

    ngrams: NgramHasher
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[SparseVector, int]]:
        """Yield each text's vector and band. Sublinear TF keeps repeated n-grams from dominating."""
        for slots, counts in self.ngrams.counts(texts):
            weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[slots]
            yield (slots, weights / np.sqrt(weights @ weights)), len(slots).bit_length()


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    `centroids` has one row per hash slot and one unit-norm column per centroid, grouped by
    language. The columns for `languages[i]` start at `firsts[i]`, and `radii[i, band]` is the
    maximum cosine distance from them at which a text is accepted.
    """

    vectoriser: TfidfVectorizer
    languages: list[str]
    firsts: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    @classmethod
    def read(cls, store: Store) -> LanguageModel:
        """Load the model from the given version of a store."""
        settings = store.properties["language_model"]
        slots = store.read("language_slots").toArrow().sort_by("slot")
        return cls(
            TfidfVectorizer(
                NgramHasher(**settings["ngrams"]), arrays.values(slots["idf"])
            ),
            settings["languages"],
            np.array(settings["firsts"], np.intp),
            arrays.elements(slots["centroids"]).reshape(
                len(slots), len(slots["centroids"][0])
            ),
            np.reshape(settings["radii"], (-1, NUM_BANDS)),
        )

    def save(self, store: Store) -> Store:
        """Commit the model, one row per slot, so later jobs can apply it without labelled data."""
        slots = {
            "slot": np.arange(len(self.centroids)),
            "idf": self.vectoriser.idf,
            "centroids": arrays.to_list_array(self.centroids),
        }
        settings = {
            "ngrams": asdict(self.vectoriser.ngrams),
            "languages": self.languages,
            "firsts": self.firsts.tolist(),
            "radii": self.radii.tolist(),
        }
        table = store.spark.createDataFrame(pa.table(slots))
        return store.commit(
            {"language_slots": table}, properties={"language_model": settings}
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score`, `margin` and `rejected` to each row, based only on its `text`.

        `score` is the cosine similarity to the nearest centroid, from 0 to 1, and `margin` is its
        lead over the next-best language. Ties are broken by language name. A rejected text still
        reports its nearest language. Null texts and texts without letters are labelled 'und',
        scored 0 and rejected, as are all texts if the model has no languages. Texts are never
        truncated. Existing columns with these names are replaced, other columns pass through, and
        empty input gives empty output.
        """
        prediction = self.verdict()
        return docs.withColumns(
            {
                name: prediction[name]
                for name in _PREDICTION_TYPE.names
                if name != "band"
            }
        )

    def verdict(self) -> Column:
        """Return a struct column with the prediction fields of `identify` and the text's `band`."""

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                starmap(self._judge, self.vectoriser.vectors(texts)), _PREDICTION_TYPE
            )

        return predict(_valid_utf8_text())

    def _judge(self, vector: SparseVector, band: int) -> tuple:
        slots, weights = vector
        if not len(slots) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, 0.0, True, band
        similarities = np.maximum.reduceat(
            weights @ self.centroids.take(slots, axis=0), self.firsts
        )
        best_index = similarities.argmax()
        second_score, score = [
            0.0,
            *(round(min(s, 1.0), 5) for s in np.sort(similarities)[-2:].tolist()),
        ][-2:]
        rejected = bool(1 - score > self.radii[best_index, band])
        return (
            self.languages[best_index],
            score,
            round(score - second_score, 5),
            rejected,
            band,
        )


def fit_language_model(
    docs: DataFrame,
    ngrams: NgramHasher = NgramHasher(),
    centroids_per_language: int = 4,
    sample_per_language: int = 2_000,
    min_score_ratio: float = 0.5,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the rows of `docs` that have a `lang` and a `text` with at least one letter.

    Document frequencies and radii are computed over all such rows, including duplicates. Each
    language's centroids are fitted on a hash-based sample of at most `sample_per_language` distinct,
    untruncated texts. The clustering task holds only a fixed-size sketch of each, regardless of
    text length. A text is rejected if its cosine similarity is below `min_score_ratio` times the
    mean for its band and language. The model is shipped to every task, so more than `max_languages`
    labels raise a `ValueError`. The result is independent of row order and partitioning.
    """
    labelled = docs.select(
        col("lang").cast("string"), _valid_utf8_text().alias("text")
    ).dropna()
    labelled = labelled.withColumn("ticket", xxhash64("text"))
    text_counts, stats = materialise_with_aggregates(
        labelled.groupBy("lang").agg(approx_count_distinct("ticket").alias("texts")),
        languages=F.count("*"),
    )
    if stats["languages"] > max_languages:
        raise ValueError(
            f"{stats['languages']} languages are more than {max_languages}"
        )

    vectoriser = TfidfVectorizer(ngrams, _compute_idf(labelled, ngrams))
    sampled_texts = labelled.join(broadcast(text_counts), "lang").where(
        pmod("ticket", "texts") < sample_per_language
    )
    vectors = materialise(_vectorize_and_sketch(sampled_texts.distinct(), vectoriser))
    sample = top_per_group(
        vectors.drop("slot", "weight"), "lang", ["ticket"], sample_per_language
    )
    assignments = sample.groupBy("lang").applyInArrow(
        lambda sketches: _cluster_sample(centroids_per_language, sketches),
        "lang STRING, ticket BIGINT, cluster BIGINT",
    )
    fitted = _compute_centroids(
        vectors.join(assignments, ["lang", "ticket"]), ngrams.slots
    )
    fitted = fitted.toArrow().sort_by([("lang", "ascending"), ("cluster", "ascending")])

    language_indices, languages = arrays.encode(fitted["lang"])
    offsets = np.searchsorted(language_indices, np.arange(len(languages)))
    centroids = arrays.matrix(fitted["centroid"], ngrams.slots).T.copy()
    max_radii = np.ones((len(languages), NUM_BANDS))
    model = LanguageModel(vectoriser, list(languages), offsets, centroids, max_radii)
    return replace(
        model, radii=1 - min_score_ratio * _compute_mean_scores(labelled, model)
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Iterable[str]
) -> DataFrame:
    """Return the rows, unchanged, that `model` classifies as one of `languages` and does not reject."""
    prediction = model.verdict()
    return docs.where(
        prediction["lang_pred"].isin(list(languages)) & ~prediction["rejected"]
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _compute_idf(labelled: DataFrame, ngrams: NgramHasher) -> np.ndarray:
    """Compute the IDF of each slot, smoothed as if one extra document contained every n-gram.

    During aggregation, an extra trailing slot holds the total document count.
    """

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(ngrams.slots + 1, np.int64)
        for slots, _ in (
            counts for batch in batches for counts in ngrams.counts(batch["text"])
        ):
            doc_freqs[slots] += 1
            doc_freqs[-1] += bool(len(slots))
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "slot BIGINT, n BIGINT"
    )
    slots, totals = map(
        arrays.values, partial_counts.groupBy("slot").sum("n").toArrow().columns
    )
    doc_freqs = np.bincount(slots, totals, ngrams.slots + 1)
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _vectorize_and_sketch(texts: DataFrame, vectoriser: TfidfVectorizer) -> DataFrame:
    """Compute the sparse vector (`slot`, `weight`) and `sketch` of each text that has a letter."""

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coefficients = np.random.default_rng(0).normal(size=vectoriser.ngrams.slots)
        for batch in (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(128)
        ):
            vectors = [vector for vector, _ in vectoriser.vectors(batch["text"])]
            columns = {name: batch[name] for name in ("lang", "ticket")} | {
                "slot": [slots.astype(np.int32) for slots, _ in vectors],
                "weight": [weights for _, weights in vectors],
                "sketch": [
                    np.bincount(
                        s % SKETCH_WIDTH, w * coefficients[s], SKETCH_WIDTH
                    ).astype(np.float32)
                    for s, w in vectors
                ],
            }
            yield pa.record_batch(columns, schema=_SAMPLE_SCHEMA)

    return texts.mapInArrow(vectorise, from_arrow_schema(_SAMPLE_SCHEMA)).where(
        size("slot") > 0
    )


def _cluster_sample(count: int, sample: pa.Table) -> pa.Table:
    """Assign each of one language's texts a `cluster`, using spherical k-means on the sketches."""
    sample = sample.sort_by("ticket")
    sketches = arrays.matrix(sample["sketch"], SKETCH_WIDTH).astype(float)
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
    clusters = find_nearest_centroid(sketches, spherical_kmeans(sketches, count))
    return sample.select(["lang", "ticket"]).append_column("cluster", [clusters])


def _compute_centroids(clustered_vectors: DataFrame, num_slots: int) -> DataFrame:
    """Compute the unit-norm `centroid` of each (`lang`, `cluster`) group."""

    def build_centroid(sums: pa.Table) -> pa.Table:
        total = np.bincount(
            arrays.values(sums["slot"]), arrays.values(sums["total"]), num_slots
        )
        centroid = (total / np.linalg.norm(total)).astype(np.float32)
        return sums.select(group_keys)[:1].append_column(
            "centroid", arrays.to_list_array(centroid[None])
        )

    group_keys = ["lang", "cluster"]
    return (
        clustered_vectors.select(*group_keys, inline(arrays_zip("slot", "weight")))
        .groupBy(*group_keys, "slot")
        .agg(F.sum(ceil(col("weight") / WEIGHT_UNIT)).alias("total"))
        .groupBy(group_keys)
        .applyInArrow(
            build_centroid, "lang STRING, cluster BIGINT, centroid ARRAY<FLOAT>"
        )
    )


def _compute_mean_scores(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean score of correctly classified texts per language and band."""
    predictions = labelled.select("lang", model.verdict().alias("verdict")).select(
        "lang", "verdict.*"
    )
    score = when(col("lang_pred") == col("lang"), col("score").cast("decimal(6, 5)"))
    aggregates = F.count(score).alias("n"), avg(score).alias("mean")
    band_stats = predictions.groupBy("lang", "band").agg(*aggregates).collect()
    band_stats = sorted(row for row in band_stats if row.n and row.band)

    def interpolate_scores(language: str) -> np.ndarray:
        language_stats = [row for row in band_stats if row.lang == language]
        language_stats = [
            row for row in language_stats if row.n >= MIN_BAND_SIZE
        ] or language_stats
        points = [(0, 0.0), *((row.band, float(row.mean)) for row in language_stats)]
        return np.interp(np.arange(NUM_BANDS), *zip(*points))

    return np.reshape(
        [interpolate_scores(language) for language in model.languages], (-1, NUM_BANDS)
    )
