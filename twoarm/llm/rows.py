"""Row indexing and stratified sampling using only the DataFrame API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from twoarm.frames import broadcast_if_small, named
from twoarm.operators.skew import look_up
from twoarm.scratch import materialize


def with_row_index(
    df: DataFrame, order_by: str | list[str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based index in ``order_by`` order, without a single-partition sort."""
    id_cols = named(band="spark_partition_id()", serial="monotonically_increasing_id()")
    sorted_df = materialize(df.orderBy(order_by).select("*", *id_cols))
    partition_stats = sorted_df.groupBy("band").agg(
        *named(held="count(*)", lowest="min(serial)")
    )
    offsets = partition_stats.selectExpr(
        "band", "sum(held) OVER (ORDER BY band) - held - lowest AS shift"
    )
    joined_df = sorted_df.join(broadcast(offsets), "band")
    return joined_df.select(*df.columns, expr("serial + shift").alias(index_col))


def stratified_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int
) -> DataFrame:
    """Deterministically sample at most ``rows_per_label`` texts for each label value.

    ``labels`` must have ``doc_id`` and the ``label_col`` column. Sampling is done on ids so that
    only the selected texts are shuffled. Rows with a null id, label or text are dropped, and
    duplicate ids count once. Returns ``label``, ``text`` and ``place``, the 1-based sampling rank
    within the label.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label")).dropna().distinct()
    )
    candidates = materialize(
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Only the lowest hashes can be selected, so prefilter to about twice the sample size to rank.
    fractions = candidates.groupBy("label").agg(
        *named(share=f"{2 * rows_per_label + 100} / count(*)")
    )
    sampled_ids = materialize(
        look_up(candidates, fractions, "label", by="doc_id")
        .selectExpr("*", "xxhash64(doc_id) / pow(2, 64) + 0.5 AS draw")
        .filter("draw <= share")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY label ORDER BY draw, doc_id) AS place"
        )
        .filter(col("place") <= rows_per_label)
    )
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(sampled_ids), "doc_id")
    )
    sample = texts.groupBy("label", "place").agg(F.min("text").alias("text"))
    num_partitions = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        -(-rows_per_label // 100),
    )
    return materialize(sample.repartition(num_partitions))
