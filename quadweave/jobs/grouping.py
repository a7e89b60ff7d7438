"""Maintain one group vertex per property value, with an edge from each vertex with that value."""

from dataclasses import dataclass

from quadweave.config import GraphConfig
from quadweave.graphs.extracts import extract_by_names
from quadweave.store import QuadStore
from quadweave.traversal import Named, TraversalSource
from quadweave.vocabulary import Role


@dataclass(frozen=True)
class GroupingPlan:
    """Settings for grouping vertices by a property.

    Each value of `key` gets a vertex labeled `group_label` that stores the value under `name_key`.
    """

    key: str
    group_label: str
    edge_label: str
    name_key: str = "name"

    def __post_init__(self):
        if self.key == self.name_key:
            raise ValueError(
                "a group must hold its value under another key than its members do"
            )


def group_by_value(
    store: QuadStore, config: GraphConfig, plan: GroupingPlan
) -> QuadStore:
    """Insert missing group vertices and membership edges, and publish them as one version.

    Existing groups and edges are reused, so the job is idempotent and can run after every load.
    Nothing is deleted: a member that no longer has a value keeps its edge.
    """
    names_by_role = {
        Role.EDGE: [plan.edge_label],
        Role.VERTEX_PROPERTY: [plan.key, plan.name_key],
    }
    g = TraversalSource(extract_by_names(store.graph(config), names_by_role))
    member_values = g.V().as_("member").values(plan.key).as_("value")
    groups = member_values.merge_vertex(
        plan.group_label, {plan.name_key: Named("value")}
    )
    return store.apply(groups.merge_edge(plan.edge_label, source="member"))
