"""Build a training mix from raw documents in five stages.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages preserve their input columns; the last one also adds ``copy``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lightyard.llm import decontamination, jaccard, language, mixing, pii
from lightyard.llm.jobs import SOURCE_WEIGHTS, read
from lightyard.session import Scratch, build_session, pin
from lightyard.sinks.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``.

    If no document has a ``lang``, all texts containing a letter are kept.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Blank texts are all kept."""
    return jaccard.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_leaks(docs, read(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for modified texts."""
    return pii.mask_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3. Blank texts are dropped."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    with Scratch(spark) as scratch:
        docs, materialized = read(spark, sf_dir), []
        for _, stage in STAGES[:-1]:
            docs = scratch.pin(stage(spark, docs, sf_dir))
            scratch.release(*materialized)
            materialized = [docs]
        return pin(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the mix")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.data), arguments.out)
