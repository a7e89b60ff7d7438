"""Change sets: the triples that a write deletes from and inserts into a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join
from quadweave.plans.scratch import materialize
from quadweave.sources.quads import TRIPLE, assign_graph


@dataclass(frozen=True)
class ChangeSet:
    """DataFrames of (s, p, o) or (g, s, p, o) rows to delete and insert. Deletes apply first.

    Duplicate rows, inserts of existing rows and deletes of missing rows are all allowed.
    """

    inserts: tuple[DataFrame, ...] = ()
    deletes: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, df: DataFrame) -> ChangeSet:
        """Build a change set from a DataFrame with a `change` column. The inverse of `rows`."""
        inserts = df.where("change = 'insert'")
        deletes = df.where("change = 'delete'")
        return cls((inserts.drop("change"),), (deletes.drop("change"),))

    def __add__(self, other: ChangeSet) -> ChangeSet:
        return ChangeSet(self.inserts + other.inserts, self.deletes + other.deletes)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> ChangeSet:
        """Apply `func` to every DataFrame."""
        return ChangeSet(tuple(map(func, self.inserts)), tuple(map(func, self.deletes)))

    def in_graph(self, graph: str | None) -> ChangeSet:
        """Convert triple changes to quad changes in the given graph."""
        return self.transform(lambda triples: assign_graph(triples, graph))

    def then(self, later: ChangeSet) -> ChangeSet:
        """Combine these triple changes with `later` ones, as if applied in sequence."""
        retained = self.inserts
        if retained and later.deletes:
            retained = (
                anti_join(union_all(*retained), union_all(*later.deletes), TRIPLE),
            )
        return ChangeSet(retained + later.inserts, self.deletes + later.deletes)

    def written(self) -> ChangeSet:
        """Materialize the changes so that repeated reads do not recompute them."""
        return ChangeSet.of(materialize(self.rows()))

    def applied_to(self, triples: DataFrame) -> DataFrame:
        """Apply these triple changes to `triples`. Materialize them with `written` first."""
        changed = union_all(*self.inserts, *self.deletes)
        return union_all(anti_join(triples, changed, TRIPLE), *self.inserts)

    def rows(self) -> DataFrame:
        """Return one row per changed triple, with a `change` column of insert or delete."""
        tagged_dfs = [
            union_all(*dfs).withColumn("is_insert", F.lit(is_insert))
            for dfs, is_insert in ((self.inserts, True), (self.deletes, False))
            if dfs
        ]
        combined = union_all(*tagged_dfs)
        change = F.when(F.max("is_insert"), "insert").otherwise("delete")
        return combined.groupBy(combined.columns[:-1]).agg(change.alias("change"))


def insert_changes(*triples: DataFrame) -> ChangeSet:
    """Return an insert-only change set."""
    return ChangeSet(inserts=triples)


def delete_changes(*triples: DataFrame) -> ChangeSet:
    """Return a delete-only change set."""
    return ChangeSet(deletes=triples)


class HasChanges(Protocol):
    """An object with pending changes to publish, such as a traversal that performed writes."""

    @property
    def changes(self) -> ChangeSet: ...


class WriteResult(NamedTuple):
    """The change set of a bulk write and a report of the outcome for its input rows."""

    changes: ChangeSet
    report: DataFrame
