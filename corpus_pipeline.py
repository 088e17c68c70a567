"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, mix and tokenize."""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starcast.llm import stages
from starcast.llm.stages import PRODUCTION_SETTINGS, PipelineSettings
from starcast.llm.tables import Corpus
from starcast.plans.stages import StagedRun
from starcast.session import build_session
from starcast.sources.delivery import fingerprint
from starcast.sources.scratch import scratch_path

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("mixing", stages.mix),
    ("tokens", stages.tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: PipelineSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the token shard index.

    Each stage commits its result as a Parquet table to the store at `output` (a scratch store by
    default), and the next stage reads it back. The `token_shards` table holds the `path` of the
    shard files. A rerun reuses committed stages and resumes from the first one whose documents,
    settings, benchmark or tokenizer have changed.
    """
    output = output or scratch_path(spark, "pipeline")
    documents_fingerprint = fingerprint(spark, f"{sf_dir}/documents.parquet")
    staged_run = StagedRun(spark, output, {"documents": documents_fingerprint})
    stage_inputs = stages.get_stage_inputs(spark, sf_dir, settings)

    def build_stage_tables(
        name: str, stage: Callable[..., DataFrame], docs: DataFrame
    ) -> dict[str, DataFrame]:
        if stage is not stages.tokenize:
            return {name: stage(spark, docs, sf_dir, settings)}
        shard_path = f"{output}/shards-{uuid.uuid4().hex[:12]}"
        shard_path_df = spark.range(1, numPartitions=1).select(
            lit(shard_path).alias("path")
        )
        return {
            name: stage(spark, docs, sf_dir, settings, shard_path),
            "token_shards": shard_path_df,
        }

    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        staged_run.stage(
            name,
            partial(build_stage_tables, name, stage, docs),
            inputs=stage_inputs[name],
        )
        docs = staged_run.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="store to commit the stages to")
    for name, default in asdict(PRODUCTION_SETTINGS).items():
        arg_type, nargs = (
            (float, "+") if isinstance(default, tuple) else (type(default), None)
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, type=arg_type, nargs=nargs
        )
    options = vars(parser.parse_args())
    data_dir = options.pop("data")
    output = options.pop("output")
    shard_index = run(
        build_session("corpus-pipeline"), data_dir, output, PipelineSettings(**options)
    )
    shard_index.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
