"""Student-record operators: entity table, column roles and row-wise statistics.

Row-wise statistics work on an array of the row's non-null values and use
only built-in array functions and lambdas, so they run inside the JVM with
no Python UDF and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import EPS, norm_category, round9

KEY = "student_id"
LABEL = "dropout_risk"
CATEGORY_COLUMNS = ("program", "campus", "scholarship", "residence", "parent_education")
GRADE_COLUMNS = ("entrance_score", "sem1_score", "sem2_score", "sem3_score", "cgpa", "assignment_mark")
ATTENDANCE_COLUMNS = ("attendance_sem1", "attendance_sem2")
NUMERIC_COLUMNS = ("age", "entrance_score", "sem1_score", "sem2_score", "sem3_score", "cgpa",
                   "assignment_mark", "attendance_sem1", "attendance_sem2", "backlogs", "distance_km")
# Lower-cased name fragments that mark a numeric column as a grade, then as attendance.
#: Dictionaries up to this many values are part of the expression instead of a join.
INLINE_CODES = 2_000
GRADE_WORDS = ("grade", "gpa", "score", "mark", "cgpa", "sgpa", "result")
ATTENDANCE_WORDS = ("attend",)


def all_students(labelled: DataFrame, unlabelled: DataFrame, key: str = KEY,
                 label: str = LABEL) -> DataFrame:
    """One row per distinct key of both tables, labelled rows first.

    Copies share a key and are identical; a key in both tables keeps its
    labelled row. One shuffle on the key; ``max_by`` picks the row.
    """
    cols = [c for c in labelled.columns if c != label]
    lab = labelled.select(*cols, F.col(label), F.lit(True).alias("is_labelled"))
    unl = unlabelled.select(*[F.col(c) if c in unlabelled.columns else F.lit(None).alias(c) for c in cols],
                            F.lit(None).cast("int").alias(label), F.lit(False).alias("is_labelled"))
    both = lab.unionByName(unl)
    rest = [c for c in both.columns if c != key]
    picked = both.groupBy(key).agg(
        F.max_by(F.struct(*rest), F.col("is_labelled").cast("int")).alias("_r"))
    return picked.select(key, *[F.col("_r")[c].alias(c) for c in rest])


def distinct_labelled(labelled: DataFrame, key: str = KEY) -> DataFrame:
    """Each labelled student once (copies are identical)."""
    return labelled.dropDuplicates([key])


# ------------------------------------------------------------------ roles

def column_roles(schema: T.StructType, key: str = KEY, label: str = LABEL) -> list[tuple[str, int, str]]:
    """Role of every column from its type and name: key, label, category, grade, attendance, numeric."""
    out = []
    for pos, f in enumerate(schema.fields):
        name = f.name.lower()
        if f.name == key:
            role = "key"
        elif f.name == label:
            role = "label"
        elif isinstance(f.dataType, T.StringType):
            role = "category"
        elif isinstance(f.dataType, T.NumericType):
            if any(w in name for w in GRADE_WORDS):
                role = "grade"
            elif any(w in name for w in ATTENDANCE_WORDS):
                role = "attendance"
            else:
                role = "numeric"
        else:
            role = "other"
        out.append((f.name, pos, role))
    return out


def align_columns(scoring: DataFrame, training_columns: list[str], fill=0) -> DataFrame:
    """Give ``scoring`` exactly ``training_columns`` in order; absent ones become ``fill``."""
    have = set(scoring.columns)
    return scoring.select(*[F.col(c) if c in have else F.lit(fill).alias(c) for c in training_columns])


# ------------------------------------------------------- row-wise statistics

def present(cols) -> Column:
    """Array of the row's non-null values of ``cols``, in the given order."""
    return F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


def row_mean(arr: Column) -> Column:
    m = F.size(arr)
    return F.when(m > 0, _sum(arr) / m)


def row_std(arr: Column) -> Column:
    """Sample standard deviation; 0 with fewer than two values."""
    m = F.size(arr)
    mean = _sum(arr) / m
    ss = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(m >= 2, F.sqrt(ss / (m - 1))).otherwise(F.lit(0.0))


def row_median(arr: Column) -> Column:
    s = F.array_sort(arr)
    m = F.size(arr)
    mid = F.floor(m / 2).cast("int")
    odd = F.element_at(s, mid + 1)
    even = (F.element_at(s, F.greatest(mid, F.lit(1))) + F.element_at(s, mid + 1)) / 2
    return F.when(m == 0, F.lit(None).cast("double")).when(m % 2 == 1, odd).otherwise(even)


def row_trend(arr: Column) -> Column:
    """Least-squares slope against 0..m-1 (gaps closed); 0 with fewer than two values."""
    m = F.size(arr)
    mean = _sum(arr) / m
    xbar = (m - 1) / 2.0
    sxy = F.aggregate(F.transform(arr, lambda x, k: (k - xbar) * (x - mean)), F.lit(0.0), lambda a, x: a + x)
    sxx = m * (m * m - 1) / 12.0
    return F.when(m >= 2, sxy / sxx).otherwise(F.lit(0.0))


def row_count(arr: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Number of values with ``lo <= x < hi`` (either bound optional)."""
    def cond(x):
        c = F.lit(True)
        if lo is not None:
            c = c & (x >= lo)
        if hi is not None:
            c = c & (x < hi)
        return c
    return F.size(F.filter(arr, cond)).cast("int")


def grade_stats(grades=GRADE_COLUMNS) -> list[Column]:
    g = present(grades)
    mean = row_mean(g)
    std = row_std(g)
    return [mean.alias("grade_mean"), std.alias("grade_std"),
            F.array_min(g).alias("grade_min"), F.array_max(g).alias("grade_max"),
            (F.array_max(g) - F.array_min(g)).alias("grade_range"),
            row_median(g).alias("grade_median"),
            (std / (mean + EPS)).alias("grade_cv")]


def grade_trend(grades=GRADE_COLUMNS) -> list[Column]:
    t = row_trend(present(grades))
    return [t.alias("grade_trend"), F.when(round9(t) > 0, 1).otherwise(0).alias("grade_improving")]


def attendance_stats(att=ATTENDANCE_COLUMNS, prefix: str = "tab_att") -> list[Column]:
    a = present(att)
    return [row_mean(a).alias(f"{prefix}_mean"), F.array_min(a).alias(f"{prefix}_min"),
            row_std(a).alias(f"{prefix}_std")]


def interactions(grades=GRADE_COLUMNS, att=ATTENDANCE_COLUMNS, grade_scale: float = 100.0) -> list[Column]:
    g = row_mean(present(grades))
    a = row_mean(present(att))
    return [(g * a).alias("grade_x_att"), (g / (a + EPS)).alias("grade_div_att"),
            ((1 - a) + (1 - g / grade_scale)).alias("risk_score")]


def record_features(students: DataFrame, key: str = KEY) -> DataFrame:
    """Grade and attendance row statistics and their interactions per student."""
    g = present(GRADE_COLUMNS)
    a = present(ATTENDANCE_COLUMNS)
    gm, am = row_mean(g), row_mean(a)
    trend = row_trend(g)
    std = row_std(g)
    return students.select(
        key, "is_labelled",
        gm.alias("grade_mean"), std.alias("grade_std"),
        F.array_min(g).alias("grade_min"), F.array_max(g).alias("grade_max"),
        (F.array_max(g) - F.array_min(g)).alias("grade_range"), row_median(g).alias("grade_median"),
        trend.alias("grade_trend"), F.when(round9(trend) > 0, 1).otherwise(0).alias("grade_improving"),
        row_count(g, hi=40).alias("grade_failing_count"), (std / (gm + EPS)).alias("grade_cv"),
        am.alias("att_mean"), F.array_min(a).alias("att_min"), row_std(a).alias("att_std"),
        (gm * am).alias("grade_x_att"), (gm / (am + EPS)).alias("grade_div_att"),
        ((1 - am) + (1 - gm / 100.0)).alias("risk_score"))


# ------------------------------------------------------------- categories

def category_dictionary(labelled: DataFrame, cols=CATEGORY_COLUMNS, missing: str = "Unknown") -> DataFrame:
    """Codes fitted on labelled rows: ``(column, value, code)`` plus each column's unseen code.

    The distinct (column, value) pairs are few; ranking them is a window
    partitioned by column over that small table.
    """
    pairs = labelled.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(missing)).alias("value"))
        for c in cols])).alias("p")).select("p.column", "p.value").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return pairs.withColumn("code", (F.dense_rank().over(w) - 1).cast("int"))


def apply_category_codes(df: DataFrame, dictionary: DataFrame, cols=CATEGORY_COLUMNS,
                         missing: str = "Unknown", most: int = INLINE_CODES) -> DataFrame:
    """Add each category's fitted code; unseen values get the category count.

    A dictionary of up to ``most`` values is looked up in place, where the rows
    lie; a larger one is joined column by column.
    """
    sizes = {r["column"]: r["n"] for r in dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    small = sum(sizes.values()) <= most
    codes = {(r["column"], r["value"]): r["code"] for r in dictionary.collect()} if small else {}
    out = df
    for c in cols:
        value, unseen = F.coalesce(F.col(c), F.lit(missing)), F.lit(int(sizes.get(c, 0)))
        if small:
            known = [F.lit(x) for (column, v), code in sorted(codes.items()) if column == c for x in (v, code)]
            out = out.withColumn(f"{c}_code", F.coalesce(F.try_element_at(F.create_map(*known), value), unseen) if known else unseen)
        else:
            own = dictionary.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias(f"{c}_code"))
            out = out.withColumn("_value", value).join(own, "_value", "left").drop("_value").fillna({f"{c}_code": int(sizes.get(c, 0))})
    return out


def label_clean_categories(df: DataFrame, cols=CATEGORY_COLUMNS) -> DataFrame:
    return df.select(*[norm_category(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])
