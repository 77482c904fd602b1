import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlens.operators.components import connected_components
from gridlens.plans.aliases import technology_alias_groups


def _components(edges):
    group = {n: n for e in edges for n in e}
    for a, b in edges:
        a, b = group[a], group[b]
        group = {n: min(a, b) if g in (a, b) else g for n, g in group.items()}
    return group


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=25))
def test_components_equal_a_plain_search(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "x int, y int"), "x", "y")
    assert {r.node: r.component for r in found.collect()} == _components(edges)


def test_a_long_chain_and_a_busy_node(spark):
    chain = list(range(300))
    random.Random(1).shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000, 1000 + i) for i in range(500)] + [(None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x int, y int"), "x", "y").collect()}
    assert found == {n: 0 if n < 300 else 1000 for n in [*chain, *range(1000, 1500)]}


def test_names_and_ids_chain(spark):
    schema = "technology_name string, source_technology_id long"
    # Made-up pairs: one name has its accent as a character of its own.
    balance = spark.createDataFrame([("Eo\u0301lica", 5), ("Eólica", 3), ("EÓLICA", 3), ("Viento", 3), ("Eolica", None), (None, None)], schema)
    generation = spark.createDataFrame([("Viento", 3), (None, 9), ("Solar", 9), ("Solar", None)], schema)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in technology_alias_groups(balance, generation).collect()}
    wind, sun = (3, 2, 2), (9, 1, 1)
    assert found == {("Eo\u0301lica", 5): (1, *wind), ("Eólica", 3): (1, *wind), ("EÓLICA", 3): (1, *wind), ("Viento", 3): (2, *wind),
                     ("Eolica", None): (1, None, 1, 0), (None, 9): (1, *sun), ("Solar", 9): (1, *sun), ("Solar", None): (1, *sun)}
