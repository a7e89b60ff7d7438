"""Mixing sources by a curriculum whose weights change during training, with built-in functions.

A source's *schedule* is an array of weights at evenly spaced moments from the start of training (0)
to its end (1), joined by straight lines. A weight is the pace at which the source's words are used.

1. Each schedule is integrated, and the sources share the budget in proportion to the integrals.
2. A source is read in epochs, each in a shuffled order of its own, up to its target. Its *demand*
   by a moment is its target times the share of its integral that lies before that moment.
3. The demand is inverted, which gives each copy of a document the moment at which it is due.
4. A range sort by moment gives the training order.

Only ids and sizes are shuffled. Running totals are taken in ranges, so the largest source is
spread over all tasks, and the sources are joined and never collected.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.llm.documents import ROW_KEY, doc_id, row_key_columns, text
from quadweave.plans.frames import spread
from quadweave.plans.joins import join
from quadweave.plans.ordering import with_global_row_number
from quadweave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

# Sums of decimals, unlike those of doubles, do not depend on the order in which tasks finish.
_WEIGHT_DECIMAL_TYPE = "decimal(38,18)"
# Weights are summed in bands of so many powers of two, so that any double fits such a decimal.
_BAND_BITS = 8
_LEAST_WEIGHT, _GREATEST_WEIGHT = 1e-100, 1e100


class MixPlan(NamedTuple):
    """A plan for training.

    `sources` has (source, weight, source_size, target). `documents` has (doc_id, source, size,
    source_size, target, taken, copies, first_position) for every input row. `order` has (position,
    moment, doc_id, source, epoch, words, `ROW_KEY`) for every copy that is taken, where `position`
    is the number of words before it in the whole mix.
    """

    sources: DataFrame
    documents: DataFrame
    order: DataFrame


def _origin() -> Column:
    """The source as a key under which null meets null."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """(origin, knots, areas, weight): two or more weights, and the integral up to each."""

    def usable(weight: Column) -> Column:
        bounded = F.least(
            F.greatest(weight, F.lit(_LEAST_WEIGHT)), F.lit(_GREATEST_WEIGHT)
        )
        return F.when((weight > 0) & (weight < math.inf), bounded).otherwise(0.0)

    def add_area(areas: Column, step: Column) -> Column:
        return F.array_append(
            areas, areas[step - 1] + (knots[step - 1] + knots[step]) / 2
        )

    given = F.transform(F.col("schedule").cast("array<double>"), usable)
    chosen = (
        schedules.where(F.size(given) > 0)
        .groupBy(_origin())
        .agg(F.max(given).alias("knots"))
    )
    knots, steps = F.col("knots"), F.size("knots") - 1
    return (
        chosen.withColumn(
            "knots", F.when(steps > 0, knots).otherwise(F.concat(knots, knots))
        )
        .withColumn(
            "areas", F.aggregate(F.sequence(F.lit(1), steps), F.lit([0.0]), add_area)
        )
        .withColumn("weight", F.col("areas")[steps] / steps)
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Reshare what lies above the sources' limits among the others, until none is above."""
    band = F.floor(F.log2("weight") / _BAND_BITS) * _BAND_BITS
    banded = sources.where("weight > 0").withColumn("unit", F.pow(2.0, band))
    level = 0.0
    while True:
        is_full = F.col("weight") * level >= F.col("source_size") * max_epochs
        units = (F.col("weight") / F.col("unit")).cast(_WEIGHT_DECIMAL_TYPE)
        sums = F.sum(F.when(is_full, F.col("source_size"))), F.sum(
            F.when(~is_full, units)
        )
        bands = banded.groupBy("unit").agg(*map(F.zeroifnull, sums)).collect()
        full_size = sum(size for _, size, _ in bands)
        open_weight = math.fsum(unit * float(weight) for unit, _, weight in bands)
        raised = (
            (budget - full_size * max_epochs) / open_weight if open_weight else level
        )
        if raised <= level:
            return level
        level = raised


def _sample_documents(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """The copies that reach each target, with their `words` and the words `before` them."""
    wanted = sources.where("quota > 0")
    epochs = wanted.select(
        "origin", F.expr("(quota - 1) DIV source_size AS last_epoch")
    )
    copies = join(sized.where("size > 0"), epochs, "origin").select(
        *sized.columns, F.explode(F.sequence(F.lit(0), "last_epoch")).alias("epoch")
    )
    lots = copies.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", *ROW_KEY))
    queued = with_global_row_number(
        lots, ["origin.source", "epoch", "lot", "serial"], "size"
    )
    starts = with_global_row_number(wanted, ["origin.source"], "queued")
    before = F.col("place") - F.col("size") - F.col("start")
    return (
        join(
            queued,
            starts.withColumn("start", F.expr("place - queued")).drop("place"),
            "origin",
        )
        .withColumn("before", before)
        .withColumn("words", F.least("size", F.col("quota") - F.col("before")))
        .where("words > 0")
    )


def _with_schedule_time(draws: DataFrame) -> DataFrame:
    """Add the `moment` at which the demand for a source reaches the middle of each copy."""
    areas = F.col("areas")
    knots = F.col("knots")
    step = F.col("step")
    share = (F.col("before") + F.col("words") / 2) / F.col("quota")
    placed = draws.withColumn("area", share * F.element_at(areas, -1)).withColumn(
        "step", F.size(F.filter(areas, lambda so_far: so_far < F.col("area"))) - 1
    )
    # Within a step the area is first * t + (last - first) * t ** 2 / 2, which is solved for t.
    first = knots[step]
    last = knots[step + 1]
    rest = F.col("area") - areas[step]
    reached = F.sqrt(F.greatest(first * first + 2 * (last - first) * rest, F.lit(0.0)))
    return placed.withColumn(
        "moment", (step + 2 * rest / (first + reached)) / (F.size(knots) - 1)
    )


def _assign_training_positions(draws: DataFrame) -> DataFrame:
    columns = (
        "moment",
        "doc_id",
        "origin.source",
        "epoch",
        "words",
        *ROW_KEY,
        "serial",
        "before",
    )
    timed = materialize(_with_schedule_time(draws).select(*columns))
    placed = with_global_row_number(timed, ["moment", "source", "before"], "words")
    return materialize(
        placed.selectExpr("place - words AS position", "*").drop("place", "before")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    corpus_epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `corpus_epochs` times all words of `docs`, which has a column `source`.

    `schedules` has `source` and `schedule`. No source gives more than `max_epochs` times its size;
    what it cannot give is shared by the others. Each gives its target, rounded down to a word: its
    last copy ends there, and all others are whole documents. The same `seed` gives the same mix.

    Null is a source like any other. A null or empty text has size 0 and is never taken. Repeated
    rows are separate documents, and copies that are due together go by source. A source without a
    schedule gets nothing, and of several schedules the greatest holds. A weight that is null,
    negative or not finite counts as 0, and any other is held between 1e-100 and 1e100; within those
    only the ratios of weights matter. An empty table gives an empty mix.
    """
    if not (0 <= corpus_epochs < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError("corpus_epochs and max_epochs must be finite and not negative")
    rows = spread(docs.select(doc_id(), text(), "source"))
    size = (
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    serial = F.monotonically_increasing_id().alias("serial")
    with releasing_shuffles(docs.sparkSession):
        counted = rows.select("doc_id", _origin(), size, *row_key_columns(), serial)
        sized, seen = materialize_with_metrics(counted, words=F.sum("size"))
        sizes = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
        sources = sizes.join(_integrate_schedules(schedules), "origin", "left").fillna(
            0.0, "weight"
        )
        sources = materialize(sources)

        level = _solve_words_per_weight(
            sources, corpus_epochs * (seen["words"] or 0), max_epochs
        )
        target = F.least(
            F.col("weight") * level, F.col("source_size") * float(max_epochs)
        )
        queued = F.expr("((quota - 1) DIV nullif(source_size, 0) + 1) * source_size")
        sources = sources.withColumns({"target": target, "quota": F.floor(target)})
        order = _assign_training_positions(
            _sample_documents(sized, sources.withColumn("queued", queued), seed)
        )

    uses = order.groupBy("serial").agg(
        F.sum("words").alias("taken"),
        F.count("*").alias("copies"),
        F.min("position").alias("first_position"),
    )
    used = sized.join(uses, "serial", "left").fillna(0, ["taken", "copies"])
    documents = join(used, sources, "origin").select(
        "doc_id", "origin.source", "size", "source_size", "target", *uses.columns[1:]
    )
    described = sources.select("origin.source", "weight", "source_size", "target")
    return MixPlan(described, documents, order.drop("serial"))


def compute_shares_by_phase(mix: MixPlan, phases: int = 10) -> DataFrame:
    """(phase, source, words, share): what a mix really feeds in each of some equal spans of words.

    This is for checking a curriculum before it is trained on. Phases count from 0, a copy that
    crosses their borders is split, and a source has no row for a phase in which it gives nothing.
    """
    if phases < 1:
        raise ValueError("there must be at least one phase")
    total = mix.order.agg(F.sum("words")).first()[0] or 1

    def phase_of(position: str) -> str:
        return f"CAST({position} AS DECIMAL(19)) * {phases} DIV {total}"

    def start_of(phase: str) -> str:
        return f"(CAST({phase} AS DECIMAL(19)) * {total} + {phases - 1}) DIV {phases}"

    touched = (
        f"explode(sequence({phase_of('position')}, {phase_of('position + words - 1')}))"
    )
    end = F.least(F.expr("position + words"), F.expr(start_of("phase + 1")))
    inside = end - F.greatest("position", F.expr(start_of("phase")))
    spans = mix.order.withColumn("phase", F.expr(touched))
    fed = (
        spans.groupBy("phase", "source")
        .agg(F.sum(inside).alias("words"))
        .where("words > 0")
    )
    length = F.expr(start_of("phase + 1")) - F.expr(start_of("phase"))
    return fed.withColumn("share", F.col("words") / length)


def _slice_words(begin: Column, end: Column) -> Column:
    """Some words of `text`, each with the white space after it. A whole text is not taken apart."""
    leading_space = F.col("text").rlike(r"\A\s").cast("int")
    first = F.when(begin > 0, begin.cast("int") + leading_space).otherwise(0)
    pieces = F.split("text", r"(?<=\s)(?=\S)")
    part = F.array_join(
        F.slice(pieces, first + 1, end.cast("int") + leading_space - first), ""
    )
    is_whole = (begin == 0) & (end == F.regexp_count("text", F.lit(r"\S+")))
    return F.when(is_whole, F.col("text")).otherwise(part)


def get_texts_in_training_order(
    docs: DataFrame, mix: MixPlan, start: int = 0, stop: int | None = None
) -> DataFrame:
    """(position, doc_id, source, epoch, text) for every copy in a mix of `docs`, range-sorted.

    To resume training, or to feed one phase, give the positions to `start` at and to `stop` before.
    Copies that cross them are cut at the word. A span without words gives no rows.
    """
    begin = F.greatest("position", F.lit(start))
    end = F.least(F.expr("position + words"), F.lit(stop))
    due = mix.order.where(begin < end)
    texts = docs.select(*row_key_columns(), text()).dropDuplicates(ROW_KEY)
    taken = _slice_words(begin - F.col("position"), end - F.col("position")).alias(
        "text"
    )
    copies = join(due, texts, ROW_KEY)
    placed = copies.select(begin.alias("position"), "doc_id", "source", "epoch", taken)
    return placed.orderBy("position")
