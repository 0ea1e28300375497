"""Network maths: gradients equal finite differences; training learns; state round-trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnwise.operators import network as N


@pytest.mark.parametrize("spec", [
    N.NetworkSpec(hidden=[5, 4], batchnorm=True, weighted=True),
    N.NetworkSpec(hidden=[6]),
    N.NetworkSpec(hidden=[3], loss="mse"),
], ids=["deep", "plain", "small"])
def test_gradients_match_finite_differences(spec):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(9, 4))
    y = (rng.random(9) > 0.5).astype(float)
    state = N.init_state(spec, 4, pos_weight=2.5)
    _, grads, _ = N.gradients(state, x, y, None, train=True)
    eps = 1e-6
    for name, g in grads.items():
        flat = state.params[name].reshape(-1)
        for idx in range(min(flat.size, 6)):
            old = flat[idx]
            flat[idx] = old + eps
            up, _, _ = N.gradients(state, x, y, None, train=True)
            flat[idx] = old - eps
            down, _, _ = N.gradients(state, x, y, None, train=True)
            flat[idx] = old
            assert (up - down) / (2 * eps) == pytest.approx(g.reshape(-1)[idx], rel=1e-4, abs=1e-7), name


@pytest.mark.parametrize("rows, least, sizes", [
    (129, 2, [64, 65]), (130, 2, [64, 64, 2]), (129, 1, [64, 64, 1]), (128, 1, [64, 64]), (1, 2, [1]), (0, 1, [])])
def test_batches_of_streamed_rows(rows, least, sizes):
    table = pd.DataFrame({"row": range(rows)})
    got = list(N.batches((table.iloc[i:i + 50] for i in range(0, rows, 50)), 64, least))
    assert [len(b) for b in got] == sizes
    assert [r for b in got for r in b["row"]] == list(range(rows))


def test_state_bytes_roundtrip():
    s = N.init_state(N.DEEP, 30, 3.0)
    t = N.NetworkState.from_bytes(s.to_bytes())
    assert all(np.array_equal(s.params[k], t.params[k]) for k in s.params) and t.pos_weight == 3.0


def test_local_training_learns_a_separable_rule():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(512, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(float)
    state = N.init_state(N.NetworkSpec(hidden=[16], lr=1e-2), 3)
    rows = pd.DataFrame({"features": list(x), "label": y})
    for _ in range(30):
        N.local_epoch(state, [rows], rng)
    out, _ = N.forward(state, x)
    assert ((out > 0) == (y > 0)).mean() > 0.95
