"""Test table-defined rules against a pure Python reference that applies them to a fixpoint."""

from collections import defaultdict

from graphlift.operators.reasoning import apply_rules
from graphlift.operators.rule_table import read_rules
from graphlift.queries.datasets import table
from graphlift.queries.reasoning import apply_rule_table
from tests.support import assert_rows, make_df, collect_rows, triples

RULES_SCHEMA = """
    rule_id bigint, rule_head struct<s: string, p: string, o: string>,
    rule_body array<struct<s: string, p: string, o: string, datatype: string>>
"""


def iri(text):
    return text, None, None


def find_bindings(body, facts):
    bindings = [{}]
    for *terms, datatype in body:
        join_vars, matches = [
            term for term in terms if bindings and term in bindings[0]
        ], defaultdict(list)
        for fact in facts:
            binding = {}
            for term, term_type, value in zip(terms, (None, None, datatype), fact):
                expected = (
                    binding.setdefault(term, value)
                    if term[0] == "?"
                    else (term, term_type, value[2])
                )
                if value != expected:
                    break
            else:
                matches[tuple(map(binding.get, join_vars))].append(binding)
        bindings = [
            left | right
            for left in bindings
            for right in matches[tuple(map(left.get, join_vars))]
        ]
    return bindings


def derive_triples(rules, asserted_facts):
    facts, fact_count = set(asserted_facts), None
    while fact_count != (fact_count := len(facts)):
        for head, body in rules:
            for binding in find_bindings(body, facts):
                s, p, o = (binding.get(term, iri(term)) for term in head)
                if s[1] is None and p[1] is None:
                    facts.add((s, p, o))
    return [(s[0], p[0], *o) for s, p, o in facts - asserted_facts]


def test_invalid_and_duplicate_rules_are_excluded(spark):
    rules = [
        (("?x", "?q", "?y"), [("?p", "like", "?q", None), ("?x", "?p", "?y", None)]),
        (("?a", "?b", "?c"), [("?d", "like", "?b", None), ("?a", "?d", "?c", None)]),
        (("?x", "p", "?unbound"), [("?x", "p", "?y", None)]),
        (("?x", "p", "?y"), [("?x", None, "?y", None)]),
        (("a", "p", "b"), []),
        (("?x", "p", "?z"), [("?x", "p", "?y", None), ("?z", "p", "unlinked", None)]),
    ]
    valid_rules, errors = read_rules(
        make_df(spark, RULES_SCHEMA, [(n, *rule) for n, rule in enumerate(rules)])
    )
    assert len(valid_rules) == 1 and list(errors) == [2, 3, 4, 5]
    objects = [("b", None, None), ("b", "xsd:string", "en")]
    graph_df = triples(
        spark, [("p", "like", "q"), *(("a", "p", *obj) for obj in objects)]
    )
    assert_rows(
        apply_rules(graph_df, valid_rules), [("a", "q", *obj) for obj in objects]
    )
    assert_rows(apply_rules(graph_df, []), [])


def test_sample_rules_derive_all_entailed_triples(spark, data_dir, duck):
    rows = duck.sql("""
        SELECT s, p, o, datatype, lang FROM graph_triples WHERE graph_name = 'instance'
        UNION SELECT *, NULL, NULL FROM graph_axioms
    """).fetchall()
    asserted_facts = {(iri(s), iri(p), tuple(o)) for s, p, *o in rows}
    rules_df = table(spark, data_dir, "graph_rules")
    errors = read_rules(rules_df).faults
    rules = [rule for rule_id, *rule in collect_rows(rules_df) if rule_id not in errors]
    assert len(rules) > 20
    assert_rows(
        apply_rule_table(spark, data_dir), derive_triples(rules, asserted_facts)
    )
