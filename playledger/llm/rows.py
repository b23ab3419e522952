"""Row keys for selecting documents on a narrow projection and joining the result back with a single shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName


def row_key(*content_cols: ColumnOrName) -> Column:
    """Build a key that identifies a row even if ids are null or duplicated. Keys sort by ``doc_id``, nulls last."""
    # Match the type of a materialized key when it is read back. A mismatch would make joins shuffle the texts again.
    stored_type = "struct<no_id:boolean, doc_id:long, content:long>"
    return F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*content_cols)).cast(
        stored_type
    )


def repeat_rows(docs: DataFrame, key: Column, copy_counts_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``copy_counts_df``, repeated ``copies`` times.

    Rows are packed into a struct to avoid column name collisions. Rows with the same key are
    deduplicated, keeping the one whose non-text columns sort first.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated_df = keyed_df.withColumn("position", row_number).filter("position = 1")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        deduplicated_df.join(copy_counts_df, "key")
        .select("row", copies)
        .select("row.*")
    )
