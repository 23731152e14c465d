"""Mix sources to target weights: whole epochs first, then weighted sampling (Efraimidis and Spirakis, 2006).

Each document's sampling key is an exponential variate divided by its quality weight. After whole epochs, the remainder
of a source's target is filled with its documents in key order. Only the keys are sorted, giving a cut-off per source
that is then applied to the documents. No per-source data is collected to the driver, so there can be as many sources
as documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from groundplan.functions.arrow import expand_struct
from groundplan.llm.corpus import (
    WORD_PATTERN,
    pack_row,
    read_corpus_table,
    text_or_empty,
)
from groundplan.operators.ordering import with_position
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize, materialize_counting

_MAX_BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN))


def tidiness(text: Column) -> Column:
    """Compute a cheap quality weight: 1 for plain prose, 0.5 if 10% of the bytes are markup or exclamation marks."""
    return 1 / (
        1
        + 10 * regexp_count(text, lit(r"[!#$%&*<=>@^_{|}~]")) / (1 + octet_length(text))
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source name to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order, nulls last. The total budget is ``total_share`` times the corpus size, and each source
    is capped at ``max_epochs`` times its own size. ``size`` and ``quality`` are functions of the text. Documents with
    null or non-positive quality are sampled last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.5
    max_epochs: float = 2
    size: Callable[[Column], Column] = word_count
    quality: Callable[[Column], Column] = tidiness
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "There must be weights, and no weight, share or number of epochs may be negative"
            )


def _prepare_samples(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``row`` with ``size``, sampling ``key`` and ``origin`` (source in a struct, for null-safe joins)."""
    text = text_or_empty("row.text")
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "row.doc_id", text), 12) + 0.5
    ) / 2.0**52
    weight = greatest(nanvl(config.quality(text).cast("double"), lit(0.0)), lit(1e-100))
    size = coalesce(config.size(text), lit(0)).cast("long")
    size_and_key = expand_struct(
        struct(size.alias("size"), (-log(uniform) / weight).alias("key"))
    )
    return pack_row(docs).select(
        "row", struct("row.source").alias("origin"), size_and_key
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [((name,), float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "origin struct<source: string>, weight double"
        )
        return materialize(
            sources.join(broadcast(weight_lookup), "origin", "left").fillna(
                0.0, ["weight"]
            )
        )
    numbered = with_position(
        sources.withColumn("source", col("origin.source")), ["source"]
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return numbered.select(
        *sources.columns,
        weight_array[(col("position") % len(weights)).cast("int")].alias("weight"),
    )


def _compute_targets(samples: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, raising the allocation per unit weight until no more sources hit their cap."""
    sources = _with_weights(
        samples.groupBy("origin").agg(F.sum("size").alias("source_size")),
        config.weights,
    )
    max_size = col("source_size") * float(config.max_epochs)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * size_per_weight >= max_size)
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.total_share
            - F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * size_per_weight, max_size)
            )
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _with_running_size(samples: DataFrame) -> DataFrame:
    """Add ``running``, the cumulative size in key order per source. A large source spans many range partitions."""
    key_sizes = samples.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    ranges = materialize(
        key_sizes.repartitionByRange("origin", "key").withColumn(
            "range", spark_partition_id()
        )
    )
    totals = ranges.groupBy("origin", "range").agg(F.sum("size").alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy("origin").orderBy("range")
    ) - col("total")
    with_offsets = ranges.join(
        totals.select("origin", "range", range_offset.alias("before")),
        ["origin", "range"],
    )
    local_cumsum = F.sum("size").over(
        Window.partitionBy("origin", "range").orderBy("key")
    )
    return with_offsets.withColumn("running", col("before") + local_cumsum)


def _with_copies(rows: DataFrame, samples: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan from ``samples``, and add ``source_size``, ``target`` and ``copies`` to ``rows``."""
    plan = _compute_targets(samples, config).withColumn(
        "epochs", expr("ifnull(floor(try_divide(target, source_size)), 0)")
    )
    remainders = plan.selectExpr(
        "origin", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    # Sample a document if at least half of it fits, which selects the prefix whose total is closest to the target.
    selected = join_key_aggregates(
        _with_running_size(samples), remainders, ["origin"]
    ).filter("running - size / 2 <= rest")
    cutoffs = selected.groupBy("origin").agg(F.max("key").alias("cutoff"))
    plan, n_sources = materialize_counting(plan.join(cutoffs, "origin", "left"))
    joined = join_key_aggregates(
        rows,
        broadcast(plan) if n_sources <= _MAX_BROADCAST_SOURCES else plan,
        ["origin"],
    )
    return joined.withColumn("copies", expr("int(epochs + if(key <= cutoff, 1, 0))"))


def source_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    For each source, ``taken`` sums to within half a document of the target. Null is treated as a separate source. A
    null or empty text has size 0, and long texts are never truncated. Rows with the same id, text and source are
    sampled together as one document. The result is independent of row order and partitioning. Empty input returns no
    rows.
    """
    samples = materialize(
        _prepare_samples(docs, config).select("row.doc_id", "origin", "size", "key")
    )
    return _with_copies(samples, samples, config).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "origin.source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row, with all its columns, by the number of ``copies`` that :func:`source_mix` assigns it."""
    rows = _prepare_samples(docs, config)
    with_copies = _with_copies(rows, materialize(rows.drop("row")), config)
    return with_copies.select("row", explode(array_repeat(lit(True), "copies"))).select(
        "row.*"
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_mix(read_corpus_table(spark, data_dir))
