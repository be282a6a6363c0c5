"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

A token budget flows down a tree such as domain, language and source. Each leaf then takes the start of its own stream
of documents, which is one seeded shuffle of them after another. Only ids and token counts are ever shuffled: a leaf's
selection comes down to a number of whole epochs and one cut-off, against which the texts are filtered as they are read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName, as_column
from millpond.llm.frames import wrap_rows, document_key, steps, unwrap_rows
from millpond.storage.scratch import Materializer, materialize


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree. ``key`` names a document's node on it; null counts as ''.

    Weights are relative to a node's siblings. They are given by a node's name, or by the tuple of names from the top
    down to it, which takes precedence. Any other node has the ``default`` weight. Weight 0 leaves a subtree out.
    """

    key: ColumnOrName
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        def given(kind: type, node: Column) -> list[Column]:
            entries = [
                part
                for name, weight in self.weights.items()
                if isinstance(name, kind)
                for part in (
                    F.lit(list(name) if kind is tuple else name),
                    F.lit(float(weight)),
                )
            ]
            return [F.try_element_at(F.create_map(*entries), node)] if entries else []

        return F.coalesce(
            *given(tuple, path),
            *given(str, F.element_at(path, -1)),
            F.lit(float(self.default)),
        )


def word_count(text: ColumnOrName = "text") -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """One row for each time that a document is drawn into a mix of ``total_tokens``, by default the corpus's own size.

    ``tokens`` gives a document's size, by default its words. No leaf gives more than ``max_epochs`` times what it has.
    Added are ``leaf`` (the path), ``leaf_budget``, ``n_tokens``, ``epoch`` and ``draw``, the sort key within an epoch.
    Documents stay whole: one is drawn if it starts within the budget, so a leaf overshoots by less than its last draw.

    A null or empty text has no tokens and is drawn like any other at no cost, unless its leaf gets no budget. Rows
    with the same ``doc_id``, or with none and the same text, tie and are drawn together. An empty table gives no rows.
    Other columns are kept, except those that have the name of an added one.
    """
    if not levels or max_epochs <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mix needs at least one level, a positive number of epochs and a budget of 0 or more"
        )
    size = word_count() if tokens is None else as_column(tokens)
    rows = wrap_rows(
        docs,
        path=F.array(
            *[
                F.coalesce(as_column(level.key).cast("string"), F.lit(""))
                for level in levels
            ]
        ),
        key=document_key(),
        tokens=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    with steps(docs.sparkSession) as keep:
        sizes = keep(rows.drop("row"))
        leaves = keep(
            sizes.groupBy("path").agg(
                F.sum("tokens").alias("available"), F.count("*").alias("documents")
            )
        )
        budgets = keep(
            allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs).filter(
                "budget > 0"
            )
        )
        cut_offs = materialize(_compute_sampling_cutoffs(sizes, budgets, seed, keep))

    epochs = rows.join(cut_offs, "path").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    draw = _sampling_hash(seed, "epoch")
    return unwrap_rows(
        epochs.filter(
            (F.col("epoch") < F.col("last_epoch")) | (draw <= F.col("last_draw"))
        ),
        leaf=F.col("path"),
        leaf_budget=F.col("budget"),
        n_tokens=F.col("tokens"),
        epoch=F.col("epoch"),
        draw=draw,
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixLevel],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add ``budget`` to one row per leaf with its ``path`` and ``available`` tokens.

    A node can take as much as the leaves below it together. So what a leaf cannot supply goes to its siblings, and
    only what all of them lack is missed by their parent and goes to the parent's siblings. The budgets are whole
    numbers that add up to the total, or to everything that the tree can give.
    """
    weights = [
        level.weight_of(F.slice("path", 1, depth))
        for depth, level in enumerate(levels, 1)
    ]
    is_wanted = F.array_min(F.array(*weights)) > 0
    capacity = F.sum(
        F.when(is_wanted, F.floor(F.col("available") * max_epochs)).otherwise(0)
    )
    total = F.sum("available") if total_tokens is None else F.lit(total_tokens)

    granted = leaves.groupBy(F.slice("path", 1, 0)).agg(F.least(total, capacity))
    for depth, weight in enumerate(weights, 1):
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            capacity.alias("capacity")
        )
        nodes = nodes.filter("capacity > 0").withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        granted = _allocate_by_weight(
            nodes.join(granted.toDF("parent", "pool"), "parent")
        )
    return leaves.join(granted, "path", "left").fillna(0, ["budget"])


def _allocate_by_weight(nodes: DataFrame) -> DataFrame:
    """Divide each parent's ``pool`` by ``weight``, at the one rate at which the nodes, held to capacity, use it up."""
    siblings = Window.partitionBy("parent")
    scarcest_first = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    so_far = scarcest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    richest_first = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    from_here = richest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    left_over = F.col("pool") - F.sum("capacity").over(so_far) + F.col("capacity")
    return (
        nodes.withColumn("rate", left_over / F.sum("weight").over(from_here))
        .withColumn(
            "share", F.least("capacity", F.col("weight") * F.max("rate").over(siblings))
        )
        .withColumn("reached", F.floor(F.sum("share").over(so_far) + 0.5))
        .select(
            "path",
            (F.col("reached") - F.lag("reached", 1, 0).over(scarcest_first)).alias(
                "budget"
            ),
        )
    )


def _sampling_hash(seed: int, epoch: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), epoch, "key"), 1)


def _compute_sampling_cutoffs(
    sizes: DataFrame, budgets: DataFrame, seed: int, keep: Materializer
) -> DataFrame:
    """For each leaf, the ``last_epoch`` that its budget reaches and the ``last_draw`` taken from that epoch.

    No leaf is sorted. The draws of a leaf of n documents are cut into the square root of n ranges, the ranges are
    summed, and only the one in which the budget ends is looked at draw by draw.
    """
    plans = budgets.selectExpr(
        "path",
        "budget",
        "int((budget - 1) div available) AS last_epoch",
        "(budget - 1) % available + 1 AS wanted",
        f"{2**63 - 1} div ceil(sqrt(documents)) AS width",
    )
    drawn = sizes.join(plans, "path").withColumn(
        "draw", _sampling_hash(seed, "last_epoch")
    )
    drawn = drawn.withColumn("range", F.expr("draw div width"))
    last_ranges = keep(_find_budget_boundary(drawn, "range"))
    last_draws = _find_budget_boundary(
        drawn.drop("wanted").join(last_ranges, ["path", "range"]), "draw"
    )
    return plans.join(last_draws, "path").select(
        "path", "budget", "last_epoch", F.col("draw").alias("last_draw")
    )


def _find_budget_boundary(drawn: DataFrame, step: str) -> DataFrame:
    """For each leaf, the value of ``step`` that holds its last ``wanted`` token, and how many are wanted from there."""
    sums = drawn.groupBy("path", "wanted", step).agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy(step)) - F.col(
        "tokens"
    )
    still_wanted = sums.withColumn("wanted", F.col("wanted") - before)
    return still_wanted.filter("wanted BETWEEN 1 AND tokens").select(
        "path", step, "wanted"
    )
