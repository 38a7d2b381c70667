"""From raw documents to packed token ids, one stage after the other.

Every stage takes ``(spark, docs, root)`` and returns a table, which is written
and read again before the next one starts. All but the last return the columns
of ``docs``. ``root`` is the folder with the other input tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import contamination, language, mixing, near_duplicates, token_blocks
from cohortlens.llm.staging import stage
from cohortlens.sources.tables import read_table

#: Overlap of word shingles, in percent, from which documents count as near-duplicates.
NEAR_PERCENT = 80
#: Seed of the order in which documents are packed; the mix repeats some, and copies should lie apart.
ORDER_SEED = 17

#: Columns that the stages read; every other column of the documents passes through untouched.
READ = ("doc_id", "text", "lang", "source")


def keeping_columns(apply: Callable) -> Callable:
    """Run a stage with the documents' other columns renamed, so that none clashes with a column of the stage."""
    @wraps(apply)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        names = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in READ}
        after = apply(spark, docs.withColumnsRenamed(names), root)
        return after.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])
    return run


@keeping_columns
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those that are empty or hold no letter."""
    found = language.identify_documents(docs)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


@keeping_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs, NEAR_PERCENT)


@keeping_columns
def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return contamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


@keeping_columns
def mixed_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the mix."""
    mix = mixing.mix(docs, mixing.alternating_weights(docs)).where("copies > 0")
    return mix.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def packed_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token ids as packed blocks; returns place, number and checksum of each document's ids."""
    return token_blocks.tokenize_documents(docs, seed=ORDER_SEED)


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("mixed_to_weights", mixed_to_weights),
    ("packed_tokens", packed_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
