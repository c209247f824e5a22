"""Influence in the network of mentions, against a dense solution of its equations."""

import numpy as np

from tallyworks import catalog
from tallyworks.operators.influence import mention_links, mention_rank


def test_scores_solve_the_equations(spark, sf001):
    activities = catalog.activities(spark, sf001)
    links = [tuple(r) for r in mention_links(activities).collect()]
    people = sorted({name for link in links for name in link})
    place, n = {name: i for i, name in enumerate(people)}, len(people)
    out = np.zeros(n)
    for source, _ in links:
        out[place[source]] += 1
    spread = np.zeros((n, n))
    for source, target in links:
        spread[place[target], place[source]] += 1 / out[place[source]]
    spread[:, out == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    got = {r["user_name"]: (r["mentioned_by"], r["score"]) for r in mention_rank(activities).collect()}
    assert got.keys() == set(people)
    assert all(abs(got[name][1] / want[i] - 1) < 1e-4 for name, i in place.items())
    assert all(got[name][0] == sum(target == name for _, target in links) for name in people[:20])
