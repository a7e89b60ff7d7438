"""RDFS inference: materializing the triples entailed by class and property hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.analytics.reachability import transitive_closure
from quadweave.functions import terms
from quadweave.plans.joins import join, anti_join_batch
from quadweave.plans.scratch import GrowingTable, materialize
from quadweave.sources.quads import TRIPLE
from quadweave.vocabulary import RDF_TYPE, ROLE_PREFIX, SUB_CLASS_OF, SUB_PROPERTY_OF


def _compute_ancestors(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all transitive superclasses as (o, above) and superproperties as (p, above).

    Both hierarchies share one transitive closure computation. Role declarations are excluded.
    """
    is_hierarchy_edge = F.col("p").isin(SUB_CLASS_OF, SUB_PROPERTY_OF) & terms.is_iri(
        "o"
    )
    edges = triples.where(is_hierarchy_edge & ~F.col("o").startswith(f"<{ROLE_PREFIX}"))
    edges = edges.selectExpr(
        "struct(p, s AS term) AS src", "struct(p, o AS term) AS dst"
    )
    closure = (
        transitive_closure(edges)
        .select("src.*", "dst.term")
        .toDF("p", "below", "above")
    )
    superproperties = closure.where(
        (F.col("p") == SUB_PROPERTY_OF) & terms.is_iri("below")
    )
    return (
        closure.where(F.col("p") == SUB_CLASS_OF).selectExpr("below AS o", "above"),
        superproperties.select(
            terms.iri_of("below").alias("p"), terms.iri_of("above").alias("above")
        ),
    )


def inferred_triples(triples: DataFrame) -> DataFrame:
    """Return the new triples that subClassOf and subPropertyOf entail from distinct `triples`.

    Each pass applies the transitive closure of both hierarchies. Another pass is needed only if the
    last one extended a hierarchy, or inferred new types while rdf:type itself has a superproperty.
    """
    inferred, known = GrowingTable(), triples
    while True:
        superclasses, superproperties = _compute_ancestors(known)
        superproperty_triples = materialize(
            join(known, superproperties, "p").selectExpr("s", "above AS p", "o")
        )
        type_triples = known.unionByName(superproperty_triples).where(
            F.col("p") == RDF_TYPE
        )
        entailed = superproperty_triples.union(
            join(type_triples, superclasses, "o").select("s", "p", "above")
        )
        new_triples = inferred.add(
            anti_join_batch(materialize(entailed.distinct()), known, TRIPLE)
        )

        trigger_predicates = [SUB_CLASS_OF, SUB_PROPERTY_OF]
        trigger_predicates += (
            []
            if superproperties.where(F.col("p") == RDF_TYPE).isEmpty()
            else [RDF_TYPE]
        )
        if new_triples.where(F.col("p").isin(trigger_predicates)).isEmpty():
            return inferred.read()
        known = triples.unionByName(inferred.read())
