"""Reading the input tables and writing predictions.

Every table is one Parquet dataset (or a CSV file with a header) named after
the table inside a folder. Readers never collect rows; they only declare the
scan so that Catalyst can prune columns and push filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.files import exists

STUDENT_TABLES = ("labelled_students", "unlabelled_students")
DATA_TABLES = ("labelled_students", "unlabelled_students", "attendance_log",
               "counsellor_notes")
#: CSV cells that mean a missing value, besides the empty cell.
MISSING_CELLS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
LEXICON_TABLES = ("keyword_lexicon", "valence_lexicon", "stop_words")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` (or ``<name>.csv`` when only that exists)."""
    path = table_path(root, name)
    csv_path = os.path.join(root, f"{name}.csv")
    if not exists(spark, path) and exists(spark, csv_path):
        return read_csv(spark, csv_path, schema=schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; quoted cells may hold commas, quotes and line breaks.

    Empty cells and those of ``MISSING_CELLS`` become NULL, all other text stays
    as it is. Without a schema, a column whose cells all read as whole numbers,
    numbers or timestamps gets that type.
    """
    cells = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    cells = cells.select(*[F.when(~F.col(f"`{c}`").isin("", *MISSING_CELLS), F.col(f"`{c}`")).alias(c)
                           for c in cells.columns])
    types = {f.name: f.dataType.simpleString() for f in schema.fields} if schema else _cell_types(cells)
    return cells.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in (types if schema else cells.columns)])


def _cell_types(cells: DataFrame) -> dict[str, str]:
    """The narrowest type that every cell of a column fits, from one pass over the table."""
    kinds = ("bigint", "double", "timestamp")
    fits = [F.bool_and(F.col(f"`{c}`").isNull() | F.col(f"`{c}`").try_cast(k).isNotNull()).alias(f"{i}_{k}")
            for i, c in enumerate(cells.columns) for k in kinds]
    some = [F.count(f"`{c}`").alias(f"{i}_n") for i, c in enumerate(cells.columns)]
    row = cells.agg(*fits, *some).first()
    return {c: next((k for k in kinds if row[f"{i}_n"] and row[f"{i}_{k}"]), "string")
            for i, c in enumerate(cells.columns)}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in every floating column by NULL (NaN compares as the largest value)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                        .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_shapes(spark: SparkSession, root: str,
                 names: tuple[str, ...] = DATA_TABLES) -> DataFrame:
    """Row and column count of each stored table, exact repeats included."""
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.col("rows"),
                             F.lit(len(df.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_predictions(predictions: DataFrame, path: str,
                      key: str = "student_id", label: str = "dropout_risk") -> None:
    """Write ``key,label`` as CSV with a header, replacing the previous output whole."""
    (predictions.select(key, label)
     .write.mode("overwrite").option("header", True).csv(path))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps don't compute it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
