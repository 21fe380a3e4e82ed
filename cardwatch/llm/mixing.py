"""Mixing sources to target weights by Pareto order sampling, in built-in functions only.

A source whose target is 2.3 times its size gives two certain copies of every document. The other 0.3 is a sample
without replacement: each document gets an inclusion probability, the documents are ranked by random odds divided by
inclusion odds, and the lowest ranks are taken. See Rosén, "On Sampling with Probability Proportional to Size" (1997).
The sample's size is fixed in words, as targets are, so a source misses its target by at most half of one document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.documents import text_or_empty
from cardwatch.operators import timeline
from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import materialize

MAX_BROADCAST_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """The mix has `share` times the corpus's words, and holds no document more than `max_copies` times.

    A document's chance of a sampled copy follows its size to the power `size_exponent`: 0 gives equal chances, and 1
    gives chances proportional to size.
    """

    share: float = 1.0
    max_copies: int = 3
    size_exponent: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.size_exponent < 0:
            raise ValueError("need share >= 0, max_copies >= 1 and size_exponent >= 0")


def assign_cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """A `weight` for each `source`: those of the cycle in turn, with sources in order of code point and null last."""
    order = {"is_null": F.isnull("source"), "name": F.coalesce("source", F.lit(""))}
    sources = materialize(docs.select("source").distinct()).withColumns(order)
    numbered = timeline.scan(sources, [], list(order), position=timeline.row_number())
    return numbered.select(
        "source", F.lit(cycle)[(F.col("position") - 1) % len(cycle)].alias("weight")
    )


def _with_sampling_columns(
    docs: DataFrame, config: MixConfig, carried: Column | str
) -> DataFrame:
    """Each row's `stratum`, which is its source in a form that joins even if null, `size` and uniform `draw`."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12)
    return docs.select(
        carried,
        F.struct("source").alias("stratum"),
        F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint").alias("size"),
        ((bits + 0.5) / 2**52).alias("draw"),
    )


def _sampling_weight(config: MixConfig) -> Column:
    return F.pow("size", config.size_exponent)


def _pareto_rank(config: MixConfig) -> Column:
    """The Pareto ranking variable q, mapped to q / (1 + q). It is 0 for a document whose inclusion is certain."""
    chance = F.least(
        F.col("quota") * _sampling_weight(config) / F.greatest("mass", F.lit(1)),
        F.lit(1),
    )
    against = F.col("draw") * (1 - chance)
    in_favour = (1 - F.col("draw")) * chance
    return against / (against + in_favour)


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    if sources.count() <= MAX_BROADCAST_SOURCES:
        return rows.join(F.broadcast(sources), "stratum")
    return join_salted(rows, sources, ["stratum"], spread_by=["draw"])


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Share the words by weight. What exceeds a source's ceiling is shared again, until no source is above its own."""
    ceiling = F.col("source_size") * float(config.max_copies)
    words_per_weight, full_before = 0.0, -1
    while True:
        is_full = F.col("weight") * words_per_weight > ceiling
        full, words, weight = sources.select(
            F.count_if(is_full),
            F.sum("source_size") * config.share
            - F.sum(F.when(is_full, ceiling).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        if full == full_before or not weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, ceiling)
            )
        words_per_weight = max(words / weight, words_per_weight)
        full_before = full


def _compute_rank_cutoffs(
    rows: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """For each source with a quota, the `cutoff` rank below which the documents' words come nearest to it.

    No source is sorted whole. A histogram of ranks, with about the square root of its documents as bins, finds the
    bin where the quota runs out, and only that bin is put in order.
    """

    def words_before(order: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("stratum").orderBy(order)
        ) - F.col("words")

    words = F.sum("size").alias("words")
    ranked = (
        _join_sources(rows, sources)
        .filter("quota > 0")
        .withColumn("rank", _pareto_rank(config))
    )
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * F.col("bins")))
    last_bins = materialize(
        ranked.groupBy("stratum", "quota", "bin")
        .agg(words)
        .withColumn("wanted", F.col("quota") - words_before("bin"))
        .filter("wanted > 0 and wanted <= words")
        .select("stratum", F.col("bin").alias("last_bin"), "wanted")
    )
    return (
        _join_sources(ranked, last_bins)
        .filter("bin = last_bin")
        .groupBy(
            "stratum",
            "wanted",
            ((F.col("bin") + 1) / F.col("bins")).alias("bin_end"),
            "rank",
        )
        .agg(words)
        .withColumn(
            "overshoots", words_before("rank") + F.col("words") / 2 > F.col("wanted")
        )
        .groupBy("stratum")
        .agg(
            F.min(
                F.when(F.col("overshoots"), F.col("rank")).otherwise(F.col("bin_end"))
            ).alias("cutoff")
        )
    )


def _build_sampling_plan(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """One row per source, from which any of its documents can work out its own copies."""
    totals = rows.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        # Rounded up and summed as a decimal, so that the sum does not depend on the order of the rows.
        F.sum(F.ceil(F.col("size") * _sampling_weight(config)).cast("decimal(28)"))
        .cast("double")
        .alias("mass"),
        F.pow(2, F.ceil(F.log2(F.count("*")) / 2)).alias("bins"),
    )
    usable = weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    by_stratum = usable.groupBy(F.struct("source").alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        _with_targets(
            materialize(
                totals.join(by_stratum, "stratum", "left").fillna({"weight": 0.0})
            ),
            config,
        )
        .withColumn(
            "certain", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        .withColumn("quota", F.col("target") - F.col("certain") * F.col("source_size"))
    )
    return materialize(
        sources.join(_compute_rank_cutoffs(rows, sources, config), "stratum", "left")
    )


def _copy_count(config: MixConfig) -> Column:
    sampled = F.when(_pareto_rank(config) < F.col("cutoff"), 1).otherwise(0)
    return (
        F.when(F.col("size") > 0, F.col("certain") + sampled).otherwise(0).cast("int")
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Each row's `doc_id`, `size` in words, `source_size`, its source's `target`, words `taken`, `copies`, `source`.

    `weights` has a `source` and a `weight`; a source without a positive, finite one is not used, and of several the
    largest counts. Null is a source like any other. Texts without words are never taken. Draws are hashes of seed, id
    and text, so reruns agree, and rows that repeat both tie and are taken together.
    """
    rows = materialize(_with_sampling_columns(docs, config, "doc_id"))
    planned = _join_sources(
        rows, _build_sampling_plan(rows, weights, config)
    ).withColumn("copies", _copy_count(config))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "stratum.source"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """The mix itself: each row as often as `allocate_copies` says. `copy_no`, from 1, replaces any such column."""
    rows = _with_sampling_columns(docs, config, F.struct("*").alias("row"))
    planned = _join_sources(
        rows, _build_sampling_plan(materialize(rows.drop("row")), weights, config)
    )
    numbers = F.slice(
        F.lit(list(range(1, config.max_copies + 1))), 1, _copy_count(config)
    )
    copies = planned.select("row", F.explode(numbers).alias("copy_no"))
    return copies.select(
        F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
    ).select("row.*")
