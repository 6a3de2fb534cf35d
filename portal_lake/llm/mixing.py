"""Mix sources by temperature sampling: weights are token shares raised to an exponent, sampled by block permutation.

Exponent 1 keeps the original proportions and exponent 0 weights all sources equally. All row processing uses Spark SQL.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.llm.columns import (
    restore_input_columns,
    doc_id,
    has_word,
    alias_input_columns,
    text_or_empty,
    word_count,
)
from portal_lake.llm.selection import deduplicate_by_id
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import Ordered, preceding_sum
from portal_lake.workspace import materialize

# Each pass evaluates every exponent reachable in seven bisection steps; three passes give an error below 1e-6.
_INTERVALS_PER_PASS = 2**7
_PASSES = 3
_ROUNDING = 1e-12


@dataclass(frozen=True)
class MixingGoal:
    """Target size and balance of a mixture. ``budget`` is the size as a multiple of the corpus token count.

    Source weights are flattened until their entropy is ``entropy`` times the maximum, as long as no source would be
    read more than ``max_epochs`` times. A distribution that is already more uniform is left unchanged.

    If ``min_budget`` is set, the mixture shrinks, down to that size at most, before uniformity is reduced. Its size
    is then the largest value up to ``budget`` that the weights allow within ``max_epochs``.
    """

    budget: float = 1.0
    entropy: float = 0.999
    max_epochs: float = 2.0
    min_budget: float | None = None

    def __post_init__(self):
        if not (
            0 < self.budget <= self.max_epochs < math.inf and 0 <= self.entropy <= 1
        ):
            raise ValueError("0 < budget <= max_epochs and 0 <= entropy <= 1 must hold")
        if not 0 < self.least_budget <= self.budget:
            raise ValueError("0 < min_budget <= budget must hold")

    @property
    def least_budget(self) -> float:
        return self.budget if self.min_budget is None else self.min_budget


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: ``weights`` has one row per source, and ``draws`` one for each time a document is sampled."""

    exponent: float
    weights: DataFrame
    draws: DataFrame

    def texts(self, docs: DataFrame) -> DataFrame:
        """Join the draws to their document ``text`` and sort them in read order."""
        texts = docs.groupBy(doc_id()).agg(F.max("text").alias("text"))
        return self.draws.join(texts, "doc_id").orderBy("progress", "doc_id")


@dataclass(frozen=True)
class _EpochPermutation:
    """The per-epoch read order of a source. It is hash-based, so each row's sort key can be computed independently."""

    block_docs: int
    seed: int

    def blocks(self) -> Column:
        return F.ceil(F.col("source_docs") / self.block_docs).alias("blocks")

    def block(self) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), "doc_id"), "blocks")

    def block_turn(self, epoch: Column, block: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), "source_key", epoch, block)

    def doc_turn(self, epoch: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), epoch, "doc_id")

    def place(self, epoch: Column) -> Column:
        return F.struct(
            self.block_turn(epoch, self.block()),
            self.block(),
            self.doc_turn(epoch),
            "doc_id",
        )


def mix_sources(
    docs: DataFrame,
    goal: MixingGoal = MixingGoal(),
    tokens: Column | None = None,
    docs_per_block: int = 32,
    seed: int = 42,
) -> Mixture:
    """Sample documents so that each ``source`` gets its weighted share of the token budget.

    ``tokens`` is the per-row token count and defaults to the word count. Each source's documents are hashed into
    blocks of about ``docs_per_block``. Every epoch permutes the blocks and the documents within them. Sampling stops
    at the document that brings the source closest to its budget, and no document repeats until all have been sampled.

    Weights have the columns ``source, source_docs, source_tokens, weight, budget_tokens``. Draws have ``doc_id,
    source, tokens, weight, epoch, position, progress``: ``position`` is the token offset within the source, and
    sorting by ``progress`` interleaves the sources. The result depends on ``seed`` but not on partitioning, and ties
    are broken by ``doc_id``.

    A null source is treated as a separate source. Documents with no tokens or a null id are never sampled, and
    documents are never truncated. Rows are deduplicated by ``doc_id``. Other columns are ignored. Empty input
    returns no rows and exponent 1.
    """
    token_count = (
        (word_count(text_or_empty()) if tokens is None else tokens)
        .cast("bigint")
        .alias("tokens")
    )
    doc_sizes = materialize(
        docs.select(
            doc_id(),
            F.struct(token_count, F.col("source").cast("string").alias("source")).alias(
                "doc"
            ),
        )
        .groupBy("doc_id")
        .agg(F.max("doc").alias("doc"))
        .select("doc_id", "doc.*", F.xxhash64("doc.source").alias("source_key"))
        .where("doc_id IS NOT NULL AND tokens > 0")
    )
    sources = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.count("*").alias("source_docs"), F.sum("tokens").alias("source_tokens")
        )
    )
    exponent = _bisect_exponent(sources, goal)
    weights = Lookup.of(_with_budgets(sources, exponent, goal), ["source_key"])
    return Mixture(
        exponent,
        weights.rows.drop("source_key"),
        _sample_to_budget(doc_sizes, weights, _EpochPermutation(docs_per_block, seed)),
    )


def sample_documents(
    docs: DataFrame,
    goal: MixingGoal = MixingGoal(),
    tokens: Column | None = None,
    docs_per_block: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Return the rows that :func:`mix_sources` samples at least once, with all their columns.

    These rows form a prefix of each source's first epoch, so each row's sort key is compared with that of its
    source's last draw. This avoids joining the texts to a list of sampled ids. Rows are deduplicated by id first.
    """
    docs = deduplicate_by_id(docs)
    mixture = mix_sources(docs, goal, tokens, docs_per_block, seed)
    order = _EpochPermutation(docs_per_block, seed)
    source_key = F.xxhash64(F.col("source").cast("string")).alias("source_key")
    sort_key = order.place(F.lit(0))
    block_counts = Lookup.of(
        mixture.weights.select(source_key, order.blocks()), ["source_key"]
    )
    first_epoch = block_counts.attach(
        mixture.draws.where("epoch = 0").select("doc_id", source_key)
    )
    cutoffs = Lookup.of(
        first_epoch.groupBy("source_key", "blocks").agg(
            F.max(sort_key).alias("last_draw")
        ),
        ["source_key"],
    )
    has_tokens = (
        has_word(text_or_empty()) if tokens is None else tokens.cast("bigint") > 0
    )
    rows = cutoffs.attach(
        alias_input_columns(docs, source_key=source_key, has_tokens=has_tokens)
    )
    return restore_input_columns(
        rows.where("has_tokens AND doc_id IS NOT NULL").where(
            sort_key <= F.col("last_draw")
        ),
        docs,
    )


def _bisect_exponent(sources: DataFrame, goal: MixingGoal) -> float:
    """Find the smallest exponent that keeps entropy and repetition within limits. Both decrease as it increases."""
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        step = (high - low) / _INTERVALS_PER_PASS
        candidates = F.transform(
            F.sequence(F.lit(0), F.lit(_INTERVALS_PER_PASS - 1)),
            lambda i: low + i * step,
        )
        [(min_exponent,)] = (
            _acceptable_exponents(sources, candidates, goal)
            .agg(F.min("exponent"))
            .collect()
        )
        high = high if min_exponent is None else min_exponent
        low = max(high - step, 0.0)
    return high


def _acceptable_exponents(
    sources: DataFrame, exponents: Column, goal: MixingGoal
) -> DataFrame:
    size = F.col("source_tokens")
    exponent = F.col("exponent")
    total = F.sum(size**exponent)
    entropy = F.log(total) - exponent * F.sum(size**exponent * F.log(size)) / total
    required_epochs = (
        goal.least_budget * F.sum(size) * F.min(size) ** (exponent - 1) / total
    )
    within_entropy_limit = entropy <= goal.entropy * F.log(F.count("*")) + _ROUNDING
    is_acceptable = within_entropy_limit & (
        required_epochs <= goal.max_epochs + _ROUNDING
    )
    candidates = sources.select(size, F.explode(exponents).alias("exponent"))
    return (
        candidates.groupBy("exponent")
        .agg(is_acceptable.alias("is_acceptable"))
        .where("is_acceptable")
    )


def _with_budgets(sources: DataFrame, exponent: float, goal: MixingGoal) -> DataFrame:
    size = F.col("source_tokens")
    [(corpus_tokens, min_size, total)] = (
        sources.agg(F.sum(size), F.min(size), F.sum(size**exponent)).fillna(1).collect()
    )
    # Round so that floating-point summation order does not affect the result.
    total = float(f"{total:.12g}")
    weight = size**exponent / total
    # The smallest source is repeated most often, so it reaches max_epochs first.
    max_feasible_budget = (
        goal.max_epochs * total * min_size ** (1 - exponent) / corpus_tokens
    )
    budget_ratio = min(max(max_feasible_budget, goal.least_budget), goal.budget)
    budget_tokens = F.least(
        F.round(weight * budget_ratio * corpus_tokens), F.floor(size * goal.max_epochs)
    )
    return sources.withColumns(
        {"weight": weight, "budget_tokens": budget_tokens.cast("bigint")}
    )


def _sample_to_budget(
    doc_sizes: DataFrame, weights: Lookup, order: _EpochPermutation
) -> DataFrame:
    source_plans = weights.select(
        "weight",
        "budget_tokens",
        order.blocks(),
        F.ceil(F.col("budget_tokens") / F.col("source_tokens"))
        .cast("int")
        .alias("epochs"),
    ).where(F.col("epochs") > 0)
    docs_with_block = source_plans.attach(doc_sizes).withColumn("block", order.block())
    epoch_blocks = materialize(
        docs_with_block.groupBy("source_key", "block", "epochs", "budget_tokens")
        .agg(F.sum("tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("turn", order.block_turn(F.col("epoch"), F.col("block")))
    )
    blocks_within_budget = (
        Ordered.of(epoch_blocks, ["source_key"], ["epoch", "turn", "block"])
        .with_running(block_start=preceding_sum(F.col("block_tokens")))
        .rows.where(F.col("block_start") < F.col("budget_tokens"))
        .select("source_key", "block", "epoch", "block_start")
    )
    block_window = Window.partitionBy("source_key", "block", "epoch").orderBy(
        order.doc_turn(F.col("epoch")), "doc_id"
    )
    position = (
        F.col("block_start") + F.sum("tokens").over(block_window) - F.col("tokens")
    )
    return (
        docs_with_block.join(blocks_within_budget, ["source_key", "block"])
        .withColumn("position", position)
        .withColumn(
            "progress",
            (F.col("position") + F.col("tokens") / 2) / F.col("budget_tokens"),
        )
        .where(F.col("progress") <= 1)
        .select("doc_id", "source", "tokens", "weight", "epoch", "position", "progress")
    )
