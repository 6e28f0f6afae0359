"""Tree ensembles as node tables: per-tree predictions and TreeSHAP.

A fitted ensemble is stored as rows (tree_id, node_id, left, right,
feature, threshold, categories, value, cover, weight).  Splits send a row
left when ``x <= threshold`` or when its category is in ``categories``.

Attributions follow the path-dependent TreeSHAP of Lundberg, Erion and Lee
(2018).  Each leaf's share of the conditional expectation
E[f | x_S] = sum_leaves v * prod_j (o_j if j in S else z_j) is expanded per
leaf, where z_j is the cover fraction of the path's splits on feature j and
o_j says whether the row satisfies them.  Summed with their Shapley weights, the
subsets without j give the integral over t from 0 to 1 of the product of
z_k + (o_k - z_k) t over the other features k.  That is a polynomial in t, so a few
Gauss-Legendre points give it exactly.  Everything is vectorised
over the rows of a batch and the leaves of a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NODE_SCHEMA = ("tree_id INT, node_id INT, left INT, right INT, feature INT, "
               "threshold DOUBLE, categories ARRAY<DOUBLE>, value DOUBLE, "
               "cover DOUBLE, weight DOUBLE")


class LeafPaths:
    """The leaves of one tree with the merged split conditions on their path."""

    def __init__(self, nodes: pd.DataFrame):
        by_id = {int(r.node_id): r for r in nodes.itertuples(index=False)}
        root = int(nodes["node_id"].min()) if 0 not in by_id else 0
        leaves = []

        def walk(nid, conds):
            r = by_id[nid]
            if r.left < 0:
                leaves.append((float(r.value), dict(conds)))
                return
            f = int(r.feature)
            cats = r.categories
            is_cat = cats is not None and len(cats) > 0 and np.isnan(r.threshold)
            for child, goes_left in ((int(r.left), True), (int(r.right), False)):
                frac = by_id[child].cover / r.cover if r.cover > 0 else 0.0
                old = conds.get(f)
                lo, hi, mask, z, cat = old if old else (-np.inf, np.inf, -1, 1.0, is_cat)
                if is_cat:
                    cm = 0
                    for c in cats:
                        cm |= 1 << int(c)
                    mask = (mask & cm) if goes_left else (mask & ~cm)
                elif goes_left:
                    hi = min(hi, r.threshold)
                else:
                    lo = max(lo, r.threshold)
                conds[f] = (lo, hi, mask, z * frac, is_cat)
                walk(child, conds)
                if old is None:
                    del conds[f]
                else:
                    conds[f] = old

        walk(root, {})
        depth = max([len(c) for _, c in leaves] + [1])
        n = len(leaves)
        self.value = np.array([v for v, _ in leaves])
        self.u = np.array([len(c) for _, c in leaves])
        self.feat = np.zeros((n, depth), dtype=np.int64)
        self.lo = np.full((n, depth), -np.inf)
        self.hi = np.full((n, depth), np.inf)
        self.mask = np.zeros((n, depth), dtype=np.int64)
        self.cat = np.zeros((n, depth), dtype=bool)
        self.z = np.ones((n, depth))
        self.valid = np.zeros((n, depth), dtype=bool)
        for i, (_, conds) in enumerate(leaves):
            for j, (f, (lo, hi, mask, z, cat)) in enumerate(sorted(conds.items())):
                self.feat[i, j], self.lo[i, j], self.hi[i, j] = f, lo, hi
                self.mask[i, j], self.cat[i, j], self.z[i, j] = mask, cat, z
                self.valid[i, j] = True
        self.depth = depth

    def satisfied(self, x: np.ndarray) -> np.ndarray:
        """o[row, leaf, j]: does the row meet the path's conditions on feature j."""
        xv = x[:, self.feat]                                   # rows x leaves x depth
        cont = (xv > self.lo) & (xv <= self.hi)
        codes = np.where(self.cat, np.nan_to_num(xv, nan=0.0), 0).astype(np.int64)
        if codes.size and (codes.min() < 0 or codes.max() > 62):
            raise ValueError("category codes must lie between 0 and 62")
        catok = ((self.mask >> codes) & 1).astype(bool)
        o = np.where(self.cat, catok, cont)
        return o & self.valid

    def predict(self, x: np.ndarray) -> np.ndarray:
        o = self.satisfied(x)
        reached = np.all(o | ~self.valid, axis=2)
        return reached.astype(float) @ self.value

    def base_value(self) -> float:
        return float(np.sum(self.value * np.prod(self.z, axis=1)))

    def _onehot(self, n_features: int) -> np.ndarray:
        key = ("_oh", n_features)
        if getattr(self, "_oh_key", None) != key:
            oh = np.zeros((len(self.u), self.depth, n_features))
            li, j = np.nonzero(self.valid)
            oh[li, j, self.feat[li, j]] = 1.0
            self._oh, self._oh_key = oh, key
        return self._oh

    def shap(self, x: np.ndarray, n_features: int, batch: int = 16) -> np.ndarray:
        """Path-dependent Shapley values, rows x features, for this tree."""
        phi = np.zeros((x.shape[0], n_features))
        for s in range(0, x.shape[0], batch):
            phi[s:s + batch] = self._shap_batch(x[s:s + batch], n_features)
        return phi

    def _shap_batch(self, x: np.ndarray, n_features: int) -> np.ndarray:
        o = self.satisfied(x).astype(float)
        z = np.where(self.valid, self.z, 1.0)
        # Each position's factor is z + (o - z) t; positions beyond the path have 1.
        gap = np.where(self.valid, o - z, 0.0)
        at, weights = np.polynomial.legendre.leggauss(self.depth // 2 + 1)
        total = np.zeros_like(o)
        for t, w in zip((at + 1) / 2, weights / 2):
            factors = z + gap * t
            total += w * np.prod(factors, axis=2, keepdims=True) / factors
        contrib = self.value[None, :, None] * gap * total
        return contrib.reshape(len(x), -1) @ self._onehot(n_features).reshape(-1, n_features)


def ensemble(nodes: pd.DataFrame):
    """[(weight, LeafPaths)] for every tree of a node table."""
    out = []
    for _, t in nodes.groupby("tree_id", sort=True):
        out.append((float(t["weight"].iloc[0]), LeafPaths(t)))
    return out


def predict_trees(trees, x: np.ndarray) -> np.ndarray:
    """rows x trees matrix of unweighted tree predictions."""
    return np.column_stack([t.predict(x) for _, t in trees])


def predict_nodes(nodes: pd.DataFrame, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trees' weights, and the rows x trees matrix of their predictions, read off a node table.

    All rows go down all trees together, one level at a time.
    """
    nodes = nodes.sort_values(["tree_id", "node_id"])
    _, roots, tree = np.unique(nodes["tree_id"], return_index=True, return_inverse=True)
    number, left, right, feature = (nodes[c].to_numpy(np.int64) for c in ("node_id", "left", "right", "feature"))
    threshold, value = nodes["threshold"].to_numpy(float), nodes["value"].to_numpy(float)
    inner, width = left >= 0, number.max() + 1
    left, right = (np.searchsorted(tree * width + number, tree * width + child) for child in (left, right))
    categories = nodes["categories"].to_numpy()
    mask = np.zeros(len(nodes), np.int64)
    by_category = inner & np.isnan(threshold)
    for i in np.flatnonzero(by_category):
        mask[i] = sum(1 << int(c) for c in categories[i])
    at, row = np.tile(roots, (len(x), 1)), np.arange(len(x))[:, None]
    while inner[at].any():
        values = x[row, np.maximum(feature[at], 0)]
        codes = np.where(by_category[at], np.nan_to_num(values), 0).astype(np.int64)
        if codes.min() < 0 or codes.max() > 62:
            raise ValueError("category codes must lie between 0 and 62")
        goes_left = np.where(by_category[at], (mask[at] >> codes) & 1 == 1, values <= threshold[at])
        at = np.where(inner[at], np.where(goes_left, left[at], right[at]), at)
    return nodes["weight"].to_numpy(float)[roots], value[at]


def explain(trees, x: np.ndarray, n_features: int):
    """(base_value, shap rows x features) of the weighted tree sum."""
    base = sum(w * t.base_value() for w, t in trees)
    phi = np.zeros((x.shape[0], n_features))
    for w, t in trees:
        phi += w * t.shap(x, n_features)
    return base, phi


def interpolated_quantile(values: np.ndarray, q: float) -> np.ndarray:
    """Row-wise quantile at position (n - 1) * q with linear interpolation."""
    v = np.sort(values, axis=1)
    pos = (v.shape[1] - 1) * q
    lo = int(np.floor(pos))
    hi = min(lo + 1, v.shape[1] - 1)
    return v[:, lo] + (pos - lo) * (v[:, hi] - v[:, lo])
