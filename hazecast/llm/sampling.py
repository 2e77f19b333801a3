"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.batches import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum `rows` and `text_bytes` in a training sample, divided equally among at most `labels` labels."""

    rows: int
    text_bytes: int
    labels: int = 256


def bounded_sample(labelled_df: DataFrame, limits: SampleLimits) -> pa.RecordBatch:
    """Sample distinct (`text`, `label`) pairs by text hash, so the result is independent of IDs and partitioning.

    Rows with a null label or null or empty text are excluded, as are texts larger than a quarter of the byte limit.
    """
    text_bytes = F.octet_length("text")
    candidates_df = labelled_df.select(sanitize_text().alias("text"), "label")
    candidates_df = candidates_df.where(
        F.col("label").isNotNull() & text_bytes.between(1, limits.text_bytes // 4)
    )
    label_stats = (
        candidates_df.groupBy("label")
        .agg(F.approx_count_distinct("text"), F.avg(text_bytes))
        .limit(limits.labels + 1)
        .collect()
    )
    if len(label_stats) > limits.labels:
        raise ValueError(f"The texts have more than {limits.labels} labels.")

    fraction = F.lit(0.0)
    for label, num_texts, mean_bytes in label_stats:
        target_rows = min(limits.rows, limits.text_bytes / mean_bytes) / len(
            label_stats
        )
        fraction = F.when(
            F.col("label") == label, target_rows / max(num_texts, 1)
        ).otherwise(fraction)
    uniform_hash = (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    sampled_df = (
        candidates_df.select(
            "text", "label", F.try_divide(uniform_hash, fraction).alias("turn")
        )
        .where("turn < 1")
        .distinct()
    )
    # The fractions only meet the limits on average. Enforce them on the small sample with a limit and a running total.
    sort_cols = ["turn", "label", "text"]
    limited_df = sampled_df.orderBy(*sort_cols).limit(limits.rows)
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        limited_df.withColumn("filled", cumulative_bytes)
        .where(F.col("filled") <= limits.text_bytes)
        .toArrow()
    )
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("text", "label")}
    )
