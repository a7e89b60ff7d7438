"""Branching steps that run sub-traversals: unions, conditionals, fallbacks and loops."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, join
from quadweave.plans.scratch import GrowingTable, LoopState, materialize
from quadweave.traversal import typed
from quadweave.traversal.filters import FilterSteps
from quadweave.traversal.predicates import as_predicate
from quadweave.traversal.traversers import By, Step


class BranchSteps(FilterSteps):
    """Steps whose arguments are functions from a traversal to a traversal.

    A branch sees the writes and aggregates of earlier branches. In `local`, `coalesce` and
    `optional`, its own side effects run once per element, regardless of the number of traversers.
    """

    def _as_typed(self) -> Self:
        column, data_type = self._typed_column()
        if typed.is_typed(data_type) or data_type == NullType():
            return self
        terms_df = self.rows.withColumn("it", typed.to_term(column, data_type))
        return self._with(terms_df.withColumn("it", typed.read("it")))

    def _united(self, branches: Sequence[Self]) -> Self:
        """Union the traversers of all branches, keeping only the step labels common to all."""
        kinds = {branch.kind for branch in branches}
        if len(kinds) != 1:
            raise TypeError(
                f"branches end on different kinds: {sorted(k.name for k in kinds)}"
            )
        if any(typed.is_typed(branch._typed_column()[1]) for branch in branches):
            branches = [branch._as_typed() for branch in branches]
        common_marks = dict(
            set.intersection(*[set(branch.marks.items()) for branch in branches])
        )
        candidate_cols = [
            "it",
            "bulk",
            "origin",
            "path",
            *(f"as_{name}" for name in sorted(common_marks)),
        ]
        common_cols = [
            name
            for name in candidate_cols
            if all(name in branch.rows.columns for branch in branches)
        ]
        rows = union_all(*[branch.rows.select(common_cols) for branch in branches])
        return self._following(branches[-1])._with(
            rows,
            kind=kinds.pop(),
            marks=common_marks,
            descending=(),
            has_moved=True,
            has_forked=True,
            is_narrow=all(branch.is_narrow for branch in branches),
        )

    def _continued(self, results: Self, using: Sequence[str]) -> Self:
        """Join each traverser to the sub-traversal `results` for its element and advance to them."""
        replaced_cols = ["it", *(f"as_{name}" for name in results.marks)]
        renames = {"origin": "at", "bulk": "times", "path": "onward"}
        results_df = results._unordered().rows.withColumnsRenamed(renames)
        rows = join(
            self._merged()._at(self._origin(using)).drop(*replaced_cols),
            results_df,
            "at",
        )
        rows = rows.withColumn("bulk", F.expr("bulk * times"))
        if {"path", "onward"} <= set(rows.columns):
            rows = rows.withColumn("path", F.concat("path", "onward"))
        return self._following(results)._with(
            rows.drop("at", "times", "onward"),
            kind=results.kind,
            marks={**self.marks, **results.marks},
            has_moved=True,
            is_narrow=results.is_narrow,
        )

    def union(self, *steps: Step) -> Self:
        """Run each branch on all traversers and union the results."""
        source = self._with(self._forked().rows, has_forked=False)
        branches = []
        for step in steps:
            branches.append(step(source))
            source = source._following(branches[-1])
        return source._united(branches)

    def side_effect(self, step: Step) -> Self:
        """Run a branch for its writes or aggregates, leaving the traversers unchanged."""
        source = self._forked()
        return source._following(step(source._with(source.rows, has_forked=False)))

    def aggregate(self, name: str, step: Step | None = None) -> Self:
        """Collect the current values, or the results of `step`, without advancing the traversers.

        They are materialized under `name`, and later steps with the same name add to them.
        `among`, `not_among` and `where` can filter against the collection, and `cap` emits it.
        """
        if step is not None:
            return self.side_effect(lambda traversal: step(traversal).aggregate(name))
        aggregated_df = materialize(
            self.rows.groupBy("it").agg(F.sum("bulk").alias("bulk"))
        )
        collection = type(self)(
            self.graph, aggregated_df, self.kind, self.per_label, has_moved=True
        )
        collection = (
            collection._united([self.sides[name], collection])
            if name in self.sides
            else collection
        )
        return self._with(self.rows, sides={**self.sides, name: collection})

    def cap(self, name: str) -> Self:
        """Replace the current traversers with the collection aggregated under `name`."""
        if self.origins is not None:
            raise ValueError("cap cannot stand in a sub-traversal")
        return self._side(name)._following(self)

    def local(self, step: Step, using: Sequence[str] = ()) -> Self:
        """Run a sub-traversal per element, so that its limits and counts apply to each."""
        source = self._forked()
        return source._continued(step(source._starts(using)), using)

    def coalesce(self, *steps: Step, using: Sequence[str] = ()) -> Self:
        """For each element, return the results of the first non-empty branch."""
        source = self._forked()
        starts = remaining = source._starts(using)
        branches = []
        for step in steps[:-1]:
            branch = step(remaining)
            branches.append(branch._with(materialize(branch.rows)))
            unmatched_df = anti_join(remaining.rows, branches[-1].rows, "origin")
            remaining = remaining._with(
                unmatched_df, origins=unmatched_df.select("origin")
            )
            remaining = remaining._following(branch)
        return source._continued(
            starts._united([*branches, steps[-1](remaining)]), using
        )

    def optional(self, step: Step, using: Sequence[str] = ()) -> Self:
        """Return the results of a sub-traversal, or the current element if there are none."""
        return self.coalesce(step, lambda traversal: traversal, using=using)

    def choose(
        self, condition: Step, then: Step, otherwise: Step | None = None
    ) -> Self:
        """Route traversers to `then` if `condition` yields a result, and the rest to `otherwise`."""
        source = self._with(materialize(self.rows), has_forked=False)
        then_branch = then(source.where(condition))
        unmatched = source.not_(condition)._following(then_branch)
        return source._united(
            [then_branch, otherwise(unmatched) if otherwise else unmatched]
        )

    def switch(
        self, by: By, *cases: tuple[Any, Step], otherwise: Step | None = None
    ) -> Self:
        """Route each traverser to the first (condition, branch) case that matches its `by` value.

        The value is looked up once for all cases. Unmatched traversers go to `otherwise`, or pass
        through unchanged if it is not given.
        """
        with_values = self._with_values(found=by)
        typed_value = with_values._typed_column("found")
        conditions = [
            as_predicate(condition).on_any(*typed_value) for condition, _ in cases
        ]
        case_index = F.coalesce(
            *[F.when(cond, i) for i, cond in enumerate(conditions)], F.lit(len(cases))
        )
        routed_df = materialize(
            with_values.rows.withColumn("found", case_index).sortWithinPartitions(
                "found"
            )
        )
        source = self._with(self.rows, has_forked=False)
        branches = []
        for case_index, step in enumerate([*(step for _, step in cases), otherwise]):
            matched = source._with(
                routed_df.where(F.col("found") == case_index).drop("found")
            )
            branches.append(step(matched) if step else matched)
            source = source._following(branches[-1])
        return source._united(branches)

    def repeat(
        self,
        step: Step,
        times: int | None = None,
        until: Step | None = None,
        emit: bool | Step = False,
        once: bool = False,
        max_depth: int = 1000,
        from_start: bool = False,
        loops: str | None = None,
        using: Sequence[str] = (),
    ) -> Self:
        """Apply a step repeatedly, materializing the traversers after each iteration.

        A traverser exits the loop after `times` iterations or when `until` yields a result. A copy
        is emitted after every iteration if `emit` is true or yields a result. Both conditions can
        access the step labels in `using`, and with `from_start` are also evaluated before the first
        iteration. Each traverser stores its iteration count under the step label given by `loops`.

        With `once`, each element is visited only once per combination of labeled values (excluding
        sacks), so the search terminates on cyclic graphs. With neither `times` nor `once`,
        termination is not guaranteed, and a loop still running at `max_depth` raises an error.
        """
        frontier = self._carrying(loops, F.lit(0)) if loops else self
        if times == 0:
            return frontier
        levels = GrowingTable()
        loop_state = LoopState(self.rows.sparkSession)
        keep_levels = emit or once or until
        start_depth = 0 if from_start else 1
        for depth in itertools.count(start_depth):
            expanded = step(frontier) if depth else frontier
            expanded = expanded._carrying(loops, F.lit(depth)) if loops else expanded
            if from_start and dict(expanded.rows.dtypes) != dict(frontier.rows.dtypes):
                raise TypeError(
                    "with from_start, a step must keep the kinds of places and names"
                )
            visited = levels.read() if once and depth > start_depth else None
            expanded = expanded._unvisited(visited) if once else expanded._merged()
            rows = (
                levels.add(expanded.rows)
                if keep_levels
                else loop_state.save(expanded.rows)[0]
            )
            frontier = expanded._with(rows, has_forked=False)
            frontier = frontier.not_(until, using) if until else frontier
            if depth == times or rows.isEmpty():
                break
            if depth >= max_depth and times is None and not once:
                raise RuntimeError(
                    f"repeat has not ended after {depth} iterations; try once=True"
                )
        if not emit and not until:
            return self._united([frontier])
        all_levels = expanded._with(levels.read(), has_forked=False, has_moved=True)
        if callable(emit):
            emitted = all_levels.or_(*filter(None, (emit, until)), using=using)
            return self._united([emitted, frontier.not_(emit, using)])
        return self._united(
            [all_levels] if emit else [all_levels.where(until, using), frontier]
        )

    def _unvisited(self, visited: DataFrame | None) -> Self:
        visit_keys = self._places(
            sorted(self.marks.keys() - self.sacks), with_current=True
        )
        deduplicated = self._first_per(visit_keys)
        return (
            deduplicated
            if visited is None
            else deduplicated._keep_found(visited.select(visit_keys), visit_keys, False)
        )
