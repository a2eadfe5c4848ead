"""Triple inference from class hierarchies, transitive properties, ``owl:sameAs`` and user rules."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from graphlift.operators.frames import join_skewed, filter_join_null_safe, union_all
from graphlift.operators.paths import connected_components, transitive_closure
from graphlift.operators.patterns import (
    Literal,
    Node,
    Pattern,
    Value,
    bindings,
    join_bindings,
)
from graphlift.operators.triples import (
    OBJECT_COLUMNS,
    TRIPLE_COLUMNS,
    Template,
    emit_triples,
    has_iri_object,
    links,
    terms_of_type,
)
from graphlift.storage.scratch import AppendOnlyScratchTable
from graphlift.vocabulary import OWL_SAME_AS, RDF_TYPE, RDFS_SUBCLASS_OF


def infer_types(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Return each subject's asserted classes and their superclasses, with the minimum ``distance``.

    The hierarchy's transitive closure is computed first, so the graph is joined only once.
    """
    hierarchy = axioms.filter(col("p") == RDFS_SUBCLASS_OF).select("s", "o")
    ancestors = transitive_closure(hierarchy.toDF("source", "target"))
    asserted = links(triples, RDF_TYPE, target="source")
    inferred = asserted.join(ancestors, "source").select("s", "target", "hops")
    return (
        inferred.union(asserted.withColumn("hops", lit(0)))
        .groupBy("s", col("target").alias("class_iri"))
        .agg(F.min("hops").alias("distance"))
    )


def close_transitive_properties(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Return the closure of each transitive property as ``p``, ``s``, ``o`` and ``hops``."""
    transitive = terms_of_type(axioms, "owl:TransitiveProperty", "p")
    edges = join_skewed(triples.filter(has_iri_object()), transitive, "p", "left_semi")
    closure = transitive_closure(
        edges.select("p", "s", "o").toDF("p", "source", "target")
    )
    return closure.toDF("p", "s", "o", "hops")


def canonical_names(
    triples: DataFrame, placeholders: Collection[str] = ()
) -> DataFrame:
    """Map each alias ``iri`` to ``canonical``, the minimum IRI in its ``owl:sameAs`` component.

    Links involving ``placeholders`` are ignored because those IRIs identify no specific entity.
    """
    same_as_edges = links(triples, OWL_SAME_AS, "source", "target")
    has_no_placeholder = ~col("source").isin(*placeholders) & ~col("target").isin(
        *placeholders
    )
    return connected_components(same_as_edges.filter(has_no_placeholder)).toDF(
        "iri", "canonical"
    )


def merge_entities(triples: DataFrame, iri_mapping: DataFrame) -> DataFrame:
    """Rewrite IRIs using the :func:`canonical_names` mapping and deduplicate the triples.

    ``merged_from`` counts the distinct input triples merged into each output triple.
    """

    def canonicalize(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(iri_mapping.toDF(column, "canonical"), column, "left")
        return joined.withColumn(column, coalesce("canonical", column)).select(
            *TRIPLE_COLUMNS
        )

    facts = triples.filter(col("p") != OWL_SAME_AS).select(*TRIPLE_COLUMNS).distinct()
    rewritten = canonicalize(facts.filter(has_iri_object()), "o").union(
        facts.filter(~has_iri_object())
    )
    return (
        canonicalize(rewritten, "s")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(count("*").alias("merged_from"))
    )


@dataclass(frozen=True)
class Rule:
    """An inference rule that derives ``head`` whenever all ``body`` patterns match.

    The body patterns must be connected by shared variables.
    """

    head: Pattern
    body: Sequence[Pattern]

    def __post_init__(self) -> None:
        bound = {term for pattern in self.body for term in pattern}
        is_unbound = [
            not isinstance(term, (str, Literal)) and term not in bound
            for term in self.head
        ]
        if None in self.head or any(is_unbound):
            raise ValueError(f"the body does not determine every term of {self.head}")
        self.join_order(0)

    def join_order(self, start_index: int) -> list[int]:
        """Order pattern indices from ``start_index`` so each shares a variable with an earlier one."""
        variables = [
            {term for term in pattern if isinstance(term, (Node, Value))}
            for pattern in self.body
        ]
        order, bound = [start_index], variables[start_index]
        while remaining := [i for i in range(len(self.body)) if i not in order]:
            order.append(max(remaining, key=lambda i: len(bound & variables[i])))
            if bound.isdisjoint(variables[order[-1]]):
                raise ValueError(
                    f"{self.body[order[-1]]} shares no variable with the rest"
                )
            bound = bound | variables[order[-1]]
        return order


def apply_rules(triples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return all triples inferred by the rules that are not already in the graph.

    Evaluation is semi-naive: after the first iteration, a rule is evaluated only with one of its
    patterns matched against the previous iteration's new triples. Rules generate no new terms, so
    evaluation always terminates.
    """
    if not rules:
        return triples.select(*TRIPLE_COLUMNS).limit(0)
    rule_positions = {
        f"rule{rule_index}_pattern{position}": (rule, position)
        for rule_index, rule in enumerate(rules)
        for position in range(len(rule.body))
    }
    match_counts = {
        name: count_if(rule.body[position].condition)
        for name, (rule, position) in rule_positions.items()
    }
    patterns = {pattern for rule in rules for pattern in (rule.head, *rule.body)}
    is_relevant = reduce(or_, (pattern.condition for pattern in patterns))
    scratch = AppendOnlyScratchTable()
    known = scratch.add(triples.select(*TRIPLE_COLUMNS).filter(is_relevant).distinct())
    candidates = [_evaluate_rule(rule, [known] * len(rule.body), 0) for rule in rules]
    while candidates:
        inferred = union_all(candidates).distinct()
        delta = scratch.add(
            filter_join_null_safe(inferred, known, TRIPLE_COLUMNS, "left_anti"),
            **match_counts,
        )
        previous, known = known, scratch.read()
        candidates = [
            _evaluate_rule(
                rule,
                [*[previous] * position, delta, *[known] * len(rule.body)],
                position,
            )
            for name, (rule, position) in rule_positions.items()
            if scratch.metrics[name]
        ]
    return scratch.read(first_part=1)


def _evaluate_rule(
    rule: Rule, sources: Sequence[DataFrame], start_index: int
) -> DataFrame:
    """Match each body pattern against its own source and emit the rule's head triples."""
    pattern_bindings = (
        bindings(sources[i], rule.body[i]) for i in rule.join_order(start_index)
    )
    solutions = reduce(join_bindings, pattern_bindings)
    s, p, o = (
        col(term.name) if isinstance(term, (Node, Value)) else term
        for term in rule.head
    )
    if isinstance(rule.head.o, Value):
        return emit_triples(
            solutions, [Template(s, p, *(o[field] for field in OBJECT_COLUMNS))]
        )
    if isinstance(o, Literal):
        return emit_triples(solutions, [Template(s, p, o.text, o.datatype, o.lang)])
    return emit_triples(solutions, [Template(s, p, o)])
