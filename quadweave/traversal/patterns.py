"""Graph pattern matching: find all distinct variable bindings that satisfy a set of clauses.

A variable binds to a vertex or a value. Variables whose names start with an underscore are
existential and are excluded from the result. Clauses can also be written as JSON-compatible data:

    ["a", "knows", "b"]                         Link, with a fourth item for `having`
    {"value": ["a", "age", "years"]}            Value
    {"has": ["a", "city", "Oslo"]}              Has
    {"labelled": ["a", "person"]}               Labelled
    {"compare": ["a", "neq", "b"]}              Compare
    {"not": [...]} and {"optional": [...]}      Not and Optional, wrapping nested clauses

Variables are bound one at a time. Each binding is expanded through the clause with the fewest
candidates and filtered by the others (generic join, Ngo et al. 2013). If even that fan-out is
large, another variable is bound first, so hub vertices are probed rather than expanded.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.graphs.base import PropertyGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, fan_out_join, join, semi_join
from quadweave.plans.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)
from quadweave.traversal import typed
from quadweave.traversal.predicates import COMPARISONS, as_predicate
from quadweave.vocabulary import Role

# Variables are bound in order of appearance as long as the candidate count is within this limit.
FEW_CANDIDATES = 64

_EXPANSION_OPTION_TYPE = (
    "struct<burden: bigint, turn: int, candidates: bigint, to: string>"
)


@dataclass(frozen=True, eq=False)
class Link:
    """Match a labelled edge from `source` to `target`. `having` filters on edge properties."""

    source: str
    label: str
    target: str
    having: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True, eq=False)
class Value:
    """Bind `variable` to a vertex property value, keeping its datatype or read as `reading`."""

    vertex: str
    key: str
    variable: str
    reading: str | None = None


@dataclass(frozen=True, eq=False)
class Has:
    """Match vertices that have a `key` property, which must satisfy `condition` if given."""

    vertex: str
    key: str
    condition: Any = None


@dataclass(frozen=True, eq=False)
class Labelled:
    """Match vertices that have the given label."""

    vertex: str
    label: str


@dataclass(frozen=True, eq=False)
class Compare:
    """Compare two variables with the operator named by `test`: eq, neq, lt, lte, gt or gte."""

    left: str
    test: str
    right: str


class _Group:
    def __init__(self, *clauses: Any):
        self.clauses = [as_clause(clause) for clause in clauses]


class Not(_Group):
    """Exclude bindings for which the nested clauses match on the shared variables (anti join)."""


class Optional(_Group):
    """Bind additional variables where the nested clauses match, else leave them null."""


Clause = Link | Value | Has | Labelled | Compare | Not | Optional

_CLAUSE_TYPES_BY_NAME = {
    clause_type.__name__.lower(): clause_type for clause_type in Clause.__args__
}


def as_clause(given: Any) -> Clause:
    """Parse a clause from its data representation, or return an existing clause unchanged."""
    if isinstance(given, Clause):
        return given
    if not isinstance(given, Mapping):
        return Link(*given)
    if len(given) != 1 or not given.keys() <= _CLAUSE_TYPES_BY_NAME.keys():
        raise ValueError(
            f"a clause has one of the keys {', '.join(_CLAUSE_TYPES_BY_NAME)}, unlike {given!r}"
        )
    ((name, arguments),) = given.items()
    return _CLAUSE_TYPES_BY_NAME[name](*arguments)


def _flatten_clauses(clauses: Iterable[Clause]) -> Iterator[Clause]:
    for clause in clauses:
        yield from (
            _flatten_clauses(clause.clauses) if isinstance(clause, _Group) else [clause]
        )


def _named(clause: Clause) -> list[str]:
    match clause:
        case (
            Link(first, _, second) | Value(first, _, second) | Compare(first, _, second)
        ):
            return [first, second]
    return [clause.vertex]


def variables(clauses: Iterable[Clause]) -> list[str]:
    """Return all variable names in order of first appearance."""
    return list(
        dict.fromkeys(
            name for clause in _flatten_clauses(clauses) for name in _named(clause)
        )
    )


def get_value_variables(clauses: Iterable[Clause]) -> set[str]:
    """Return the variables that bind to values rather than vertices."""
    return {
        clause.variable
        for clause in _flatten_clauses(clauses)
        if isinstance(clause, Value)
    }


def _get_matching_edges(
    graph: PropertyGraph, labels: Iterable[str], having: Mapping[str, Any]
) -> DataFrame:
    edges_df = graph.edge_candidates.where(
        graph.is_named(Role.EDGE, F.col("label"), *labels)
    )
    for key, condition in having.items():
        is_match = graph.is_named(Role.EDGE_PROPERTY, F.col("key"), key)
        is_match &= as_predicate(condition).on_term("value")
        properties_df = graph.annotation_candidates(Role.EDGE_PROPERTY).where(is_match)
        edges_df = semi_join(
            edges_df, properties_df.selectExpr("owner AS edge"), "edge"
        )
    return graph.among_vertices(
        edges_df.select("src", "label", "dst").distinct(), "src", "dst"
    )


def _get_property_values(graph: PropertyGraph, clause: Clause) -> DataFrame:
    match clause:
        case Link():
            return _get_matching_edges(graph, [clause.label], clause.having)
        case Labelled():
            return graph.labelled(clause.label)
        case Has(condition=None):
            return graph.properties(clause.key).select("vertex").distinct()
        case Has():
            is_match = as_predicate(clause.condition).on_term("value")
            return (
                graph.properties(clause.key).where(is_match).select("vertex").distinct()
            )
    value = typed.read("value", clause.reading).alias("value")
    return (
        graph.properties(clause.key)
        .select("vertex", value)
        .where("isnotnull(value)")
        .distinct()
    )


def _relations(
    graph: PropertyGraph, clauses: Sequence[Clause]
) -> dict[Clause, DataFrame]:
    """Materialize the distinct matches of each leaf clause, with one column per variable."""

    def get_table_key(clause: Clause) -> Any:
        """Key tables so unfiltered links share one, as do values with the same key and reading."""
        if isinstance(clause, Link) and not clause.having:
            return Link
        return (clause.key, clause.reading) if isinstance(clause, Value) else clause

    table_clauses = [
        clause
        for clause in _flatten_clauses(clauses)
        if not isinstance(clause, Compare)
    ]
    tables = {
        get_table_key(c): _get_property_values(graph, c)
        for c in table_clauses
        if get_table_key(c) is not Link
    }
    if labels := {
        clause.label for clause in table_clauses if get_table_key(clause) is Link
    }:
        tables[Link] = _get_matching_edges(graph, labels, {})
    tables = dict(zip(tables, materialize_all(*tables.values())))
    relations = {}
    for clause in table_clauses:
        df = tables[get_table_key(clause)]
        if isinstance(clause, Link):
            df = df.where(graph.is_named(Role.EDGE, F.col("label"), clause.label)).drop(
                "label"
            )
            df = (
                df.where("src = dst").drop("dst")
                if clause.source == clause.target
                else df
            )
        relations[clause] = df.toDF(*variables([clause]))
    return relations


class _Way(NamedTuple):
    """A clause that joins the bound variable `start` to the unbound `variable`."""

    clause: Clause
    start: str
    variable: str


class _PatternMatcher:
    def __init__(self, relations: Mapping[Clause, DataFrame]):
        self._relations = relations

    def solve(
        self, bindings: DataFrame, clauses: Sequence[Clause], output_vars: set[str]
    ) -> DataFrame:
        """Extend distinct bindings with the clauses and project the result to `output_vars`."""
        remaining = list(clauses)
        while remaining:
            required = list(
                itertools.takewhile(lambda c: not isinstance(c, Optional), remaining)
            )
            first = remaining[0]
            remaining = remaining[len(required) or 1 :]
            needed_vars = {*output_vars, *variables(remaining)}
            bindings = (
                bindings if required else self._optionally(bindings, first, needed_vars)
            )
            bindings = self._complete(bindings, required, needed_vars)
        return bindings

    def _matches(
        self, bindings: DataFrame, group: _Group, output_vars: set[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return a group's matches and its join keys, the variables it shares with `bindings`."""
        join_keys = [name for name in variables([group]) if name in bindings.columns]
        if not join_keys:
            raise ValueError(
                "a negated or optional group must share a variable with the others"
            )
        keys_df = bindings.select(join_keys).distinct()
        return self.solve(keys_df, group.clauses, {*join_keys, *output_vars}), join_keys

    def _optionally(
        self, bindings: DataFrame, group: Optional, output_vars: set[str]
    ) -> DataFrame:
        bindings = materialize(bindings)
        matches_df, join_keys = self._matches(bindings, group, output_vars)
        matches_df = materialize(matches_df)
        return union_all(
            fan_out_join(bindings, matches_df, join_keys),
            anti_join(bindings, matches_df, join_keys),
        )

    def _checked(self, bindings: DataFrame, clause: Clause) -> DataFrame:
        if isinstance(clause, Not):
            bindings = materialize(bindings)
            return join(bindings, *self._matches(bindings, clause, set()), "left_anti")
        if isinstance(clause, Compare):
            operands = [
                (F.col(name), bindings.schema[name].dataType) for name in _named(clause)
            ]
            return bindings.where(
                typed.compare_values(COMPARISONS[clause.test], *operands)
            )
        return join(bindings, self._relations[clause], variables([clause]), "left_semi")

    def _complete(
        self, bindings: DataFrame, clauses: list[Clause], output_vars: set[str]
    ) -> DataFrame:
        """Filter by each clause whose variables are bound, then bind one more and recurse."""
        unbound = variables(clause for clause in clauses if clause in self._relations)
        unbound = [name for name in unbound if name not in bindings.columns]
        pending = [clause for clause in clauses if {*variables([clause])} & {*unbound}]
        for clause in itertools.filterfalse(pending.__contains__, clauses):
            bindings = self._checked(bindings, clause)
        if unused_vars := {*bindings.columns} - {*output_vars, *variables(pending)}:
            bindings = bindings.drop(*unused_vars).distinct()
        if not pending:
            return bindings
        branch_dfs = [
            self._complete(
                extended_df,
                [clause for clause in pending if clause is not satisfied],
                output_vars,
            )
            for extended_df, satisfied in self._extended(
                bindings, self._ways(pending, unbound)
            )
        ]
        may_overlap = len(branch_dfs) > 1 and not {*bindings.columns} <= output_vars
        return (
            union_all(*branch_dfs).distinct() if may_overlap else union_all(*branch_dfs)
        )

    def _ways(self, clauses: list[Clause], unbound: list[str]) -> list[_Way]:
        """Return expansions to the first reachable variable and unbound ones connected to it."""
        expansions = [
            _Way(clause, *endpoints)
            for clause in clauses
            if clause in self._relations
            for endpoints in itertools.permutations(variables([clause]), 2)
            if endpoints[1] in unbound
        ]
        expansions.sort(key=lambda e: unbound.index(e.variable))
        frontier = [e for e in expansions if e.start not in unbound]
        if not frontier:
            raise ValueError(
                f"no clause links the variable {unbound[0]!r} with a bound one"
            )
        connected_vars = {frontier[0].variable}
        for _ in unbound:
            connected_vars |= {
                e.variable for e in expansions if e.start in connected_vars
            }
        return [e for e in frontier if e.variable in connected_vars]

    def _extended(
        self, bindings: DataFrame, expansions: list[_Way]
    ) -> Iterator[tuple[DataFrame, Clause | None]]:
        """Per chosen variable, yield the extended bindings and any clause they all satisfy."""
        if len(expansions) == 1:
            ((clause, start, _),) = expansions
            yield fan_out_join(
                materialize(bindings), self._relations[clause], start
            ), clause
            return
        groups = [
            [*group]
            for _, group in itertools.groupby(
                expansions, operator.attrgetter("variable")
            )
        ]
        counted_df = bindings
        options = []
        candidate_dfs = {}
        for group_index, group in enumerate(groups):
            for expansion in group:
                relation = self._relations[expansion.clause]
                count_col = f"__count_{expansions.index(expansion)}"
                counted_df = join(
                    counted_df,
                    relation.groupBy(expansion.start).count(),
                    expansion.start,
                )
                counted_df = counted_df.withColumnRenamed("count", count_col)
                join_key = F.concat(
                    F.lit(count_col + ":"), F.col(expansion.start).cast("string")
                )
                cost = F.greatest(count_col, F.lit(FEW_CANDIDATES))
                options.append(
                    F.struct(cost, F.lit(group_index), count_col, join_key).cast(
                        _EXPANSION_OPTION_TYPE
                    )
                )
                candidate_dfs[expansion] = relation.select(
                    join_key.alias("__way"), expansion.variable
                )
        cheapest = F.least(*options)
        routing_columns = cheapest["turn"].alias("__turn"), cheapest["to"].alias(
            "__way"
        )
        routed_df = counted_df.select(*bindings.columns, *routing_columns)
        routed_df, metrics = materialize_with_metrics(
            routed_df, turns=F.collect_set("__turn")
        )
        for group_index in sorted(metrics["turns"]) or [0]:
            group, branch_df = groups[group_index], routed_df.where(
                F.col("__turn") == group_index
            )
            extended_df = fan_out_join(
                branch_df, union_all(*map(candidate_dfs.get, group)), "__way"
            )
            yield extended_df.drop("__turn", "__way"), (
                group[0].clause if len(group) == 1 else None
            )


def match_pattern(
    graph: PropertyGraph,
    pattern: Sequence[Any],
    initial_bindings: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct bindings that match a pattern, with one column per variable.

    `initial_bindings` may supply distinct starting values for some variables. Otherwise the search
    starts from the matches of the first clause. Every other variable must be connected to these.
    """
    clauses = [as_clause(clause) for clause in pattern]
    names = variables(clauses)
    relations = _relations(graph, clauses)
    output_vars = {name for name in names if not name.startswith("_")}
    if initial_bindings is not None:
        output_vars |= {*initial_bindings.columns}
    elif clauses and clauses[0] in relations:
        initial_bindings = relations[clauses.pop(0)]
    else:
        raise ValueError("a pattern must start with a clause that binds a variable")
    matches_df = _PatternMatcher(relations).solve(
        initial_bindings, clauses, output_vars
    )
    return matches_df.select([name for name in names if name in matches_df.columns])
