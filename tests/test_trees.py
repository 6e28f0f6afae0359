"""Tree node tables: predictions and TreeSHAP against brute force."""

from __future__ import annotations

import itertools
from math import factorial

import numpy as np
import pandas as pd

from wattframe.operators.trees import LeafPaths, ensemble, explain, interpolated_quantile


def _node(nid, left=-1, right=-1, feature=-1, threshold=np.nan, categories=None,
          value=0.0, cover=1.0):
    return dict(tree_id=0, node_id=nid, left=left, right=right, feature=feature,
                threshold=threshold, categories=categories, value=value, cover=cover,
                weight=1.0)


def test_single_split_attributions():
    nodes = pd.DataFrame([_node(0, 1, 2, 0, 0.5, value=15.0, cover=4.0),
                          _node(1, value=10.0, cover=3.0), _node(2, value=30.0, cover=1.0)])
    base, phi = explain(ensemble(nodes), np.array([[0.0], [1.0]]), 1)
    assert base == 15.0
    assert np.allclose(phi[:, 0], [-5.0, 15.0])


def _random_tree(rng, depth, n_features):
    rows, counter = [], [0]

    def make(d, cover):
        nid = counter[0]
        counter[0] += 1
        if d == depth or rng.random() < 0.2:
            rows.append(_node(nid, value=float(rng.normal() * 10), cover=cover))
            return nid
        f = int(rng.integers(n_features))
        left_cover = cover * rng.uniform(0.2, 0.8)
        row = _node(nid, feature=f, cover=cover)
        if f == 0:
            row["categories"] = [0.0, 2.0]
        else:
            row["threshold"] = float(rng.normal())
        rows.append(row)
        row["left"] = make(d + 1, left_cover)
        row["right"] = make(d + 1, cover - left_cover)
        return nid

    make(0, 100.0)
    return pd.DataFrame(rows)


def _expectation(by_id, x, subset, nid=0):
    r = by_id[nid]
    if r.left < 0:
        return r.value
    if r.feature in subset:
        left = (x[r.feature] in r.categories) if r.categories is not None \
            else x[r.feature] <= r.threshold
        return _expectation(by_id, x, subset, r.left if left else r.right)
    lc, rc = by_id[r.left].cover, by_id[r.right].cover
    return (lc * _expectation(by_id, x, subset, r.left)
            + rc * _expectation(by_id, x, subset, r.right)) / r.cover


def test_treeshap_equals_brute_force_shapley():
    rng = np.random.default_rng(1)
    nf = 4
    for _ in range(6):
        nodes = _random_tree(rng, 5, nf)
        by_id = {r.node_id: r for r in nodes.itertuples()}
        tree = LeafPaths(nodes)
        x = np.column_stack([rng.integers(0, 4, 20).astype(float),
                             rng.normal(size=(20, nf - 1))])
        base, phi = explain([(1.0, tree)], x, nf)
        for i in range(len(x)):
            want = np.zeros(nf)
            for f in range(nf):
                others = [g for g in range(nf) if g != f]
                for s in range(nf):
                    for sub in itertools.combinations(others, s):
                        w = factorial(s) * factorial(nf - s - 1) / factorial(nf)
                        want[f] += w * (_expectation(by_id, x[i], set(sub) | {f})
                                        - _expectation(by_id, x[i], set(sub)))
            assert np.allclose(phi[i], want, atol=1e-9)
            assert abs(base + phi[i].sum() - tree.predict(x[i:i + 1])[0]) < 1e-9


def test_interpolated_quantile_of_trees():
    assert interpolated_quantile(np.array([[1.0, 2.0, 4.0, 10.0]]), 0.5)[0] == 3.0
