"""Helpers for reading documents, building row keys and applying Python UDFs to text.

Operators work on narrow projections to avoid shuffling the text. Each result row carries its document's
``row_key``, which ``fetch_documents`` uses to join back to the selected documents.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from evenkeel.operators.columns import quoted
from evenkeel.session import apply_defaults
from evenkeel.sources.files import JSON, has_few_splits, join_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus, repartitioning it if it has too few splits to use every core."""
    path = join_path(data_dir, f"{name}.parquet")
    df = apply_defaults(spark).read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if has_few_splits(spark, path, num_cores, _BYTES_PER_CORE)
        else df
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def row_key() -> Column:
    """Build a row key that tolerates null or non-unique IDs. Rows with the same ID and text count as duplicates."""
    return F.struct(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("row_key")


def full_row_key(docs: DataFrame) -> Column:
    """Extend ``row_key`` with a hash of all non-text columns, for operators that must distinguish rows by them."""
    non_text_columns = [name for name in docs.columns if name != "text"]
    return (
        row_key()
        .withField("others_hash", _hash_columns(non_text_columns))
        .alias("row_key")
    )


def hash_if_null_id(df: DataFrame, id_column: str = "doc_id") -> Column:
    """Hash all columns of rows with a null ID. Use it to salt a sampling hash so that these rows do not cause skew."""
    return F.when(F.isnull(id_column), _hash_columns(df.columns))


def _hash_columns(columns: list[str]) -> Column:
    """Hash the columns as JSON, because Spark cannot hash map and variant types directly."""
    return F.xxhash64(F.to_json(F.struct(*map(quoted, columns)), JSON.options))


def claim(prefer_largest_id: bool = False) -> Column:
    """Build the sort key that selects which row to keep among duplicates. The row with the lowest key is kept.

    Null IDs sort last, and a generated row number breaks ties. That number is non-deterministic,
    so checkpoint the result before using it.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        (F.bitwise_not("doc_id") if prefer_largest_id else F.col("doc_id")).alias(
            "rank"
        ),
        F.monotonically_increasing_id().alias("row_no"),
    ).alias("claim")


def fetch_documents(docs: DataFrame, selected: DataFrame, key: Column) -> DataFrame:
    """Return one full row of ``docs`` per row of ``selected``, joining ``key`` to ``row_key`` in a single shuffle.

    The other columns of ``selected`` are appended, replacing any columns of ``docs`` with the same name.
    """
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    numbered = docs.select(key, F.struct("*").alias("document")).withColumn(
        "repeat_no", row_number
    )
    matched = numbered.where("repeat_no = 1").join(selected, "row_key")
    return unpack_struct(
        matched, "document", *(name for name in selected.columns if name != "row_key")
    )


def unpack_struct(df: DataFrame, struct_column: str, *extra_columns: str) -> DataFrame:
    """Select the fields of ``struct_column``, then ``extra_columns``, which take precedence on name conflicts."""
    extra_names = {name.lower() for name in extra_columns}
    fields = [
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *(F.col(struct_column)[name].alias(name) for name in fields), *extra_columns
    )


def apply_text_udf(
    function: Callable[[bytes], object], text: Column | str, return_type: str
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text using an Arrow UDF. Nulls are treated as empty strings."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(item.as_py()) for item in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(null_to_empty(text).cast("binary"))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows, taking those with the lowest ``key`` hashes. Only the hashes are shuffled.

    Rows with a null key are hashed on all their columns, which are read only if such rows exist.
    """
    row_count, non_null_count = df.agg(F.count("*"), F.count(key)).first()
    if row_count <= max_rows:
        return df
    null_key_salt = [hash_if_null_id(df, key)] if non_null_count < row_count else []
    row_hash = F.shiftrightunsigned(F.xxhash64(key, *null_key_salt, F.lit(seed)), 12)
    upper_bound = int(2**52 * min(1.0, 2 * max_rows / row_count))
    lowest = (
        df.select(row_hash.alias("draw"))
        .where(F.col("draw") < upper_bound)
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    candidate_count, max_hash = lowest.agg(F.count("*"), F.max("draw")).first()
    return df.where(
        row_hash < (max_hash if candidate_count > max_rows else upper_bound)
    )
