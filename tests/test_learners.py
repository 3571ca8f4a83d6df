"""The in-task learners: against brute force, finite differences and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pytest

from barloom.learners import cuts as cuts_module
from barloom.learners.base import Adam, TrainingSet
from barloom.learners.boosting import BoostedStumps
from barloom.learners.chain import Chain, Search, fit_chains, build_searches
from barloom.learners.cuts import ExactSplitter
from barloom.learners.forest import RandomForest
from barloom.learners.perceptron import Perceptron
from barloom.learners.stages import PCAStage, ScalerStage, SelectKBestStage
from barloom.spec import FoldScheme

CLASSIFIERS = [
    BoostedStumps(30),
    BoostedStumps(30, rate=0.5),
    RandomForest(20),
    RandomForest(20, max_depth=None, min_leaf=5),
    *(
        Perceptron(20, activation, rate=0.01)
        for activation in ("relu", "tanh", "logistic")
    ),
]


def make_classification_problem(
    n_rows: int, n_classes: int, seed: int = 0
) -> TrainingSet:
    """Column 2 decides the class, up to noise. Column 0 is constant, and values repeat."""
    random = np.random.default_rng(seed)
    x = random.normal(size=(n_rows, 6)).round(1) * [0, 1, 1, 1, 1, 100]
    return TrainingSet(
        x,
        np.digitize(
            x[:, 2] + random.normal(0, 0.3, n_rows),
            [0] if n_classes == 2 else [-0.5, 0.5],
        ),
    )


def fit_chain_state(chain: Chain, x: np.ndarray, y: np.ndarray) -> dict | None:
    return fit_chains(x, {"y": y}, [(chain, "y")])[0].state


def compute_gini_impurity(
    y: np.ndarray, weights: np.ndarray, goes_left: np.ndarray
) -> float:
    sides = [np.bincount(y[side], weights[side]) for side in (goes_left, ~goes_left)]
    return sum(side.sum() - (side**2).sum() / side.sum() for side in sides)


def find_min_impurity(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return min(
        compute_gini_impurity(y, weights, column <= value)
        for column in x.T
        for value in np.unique(column)[:-1]
    )


@pytest.mark.parametrize(
    ("classifier", "n_classes"),
    [(classifier, 2) for classifier in CLASSIFIERS]
    + [(classifier, 3) for classifier in CLASSIFIERS[2:]],
    ids=repr,
)
def test_a_planted_signal_is_learnt_and_noise_is_not(classifier, n_classes):
    chain, (x, y), held_out = (
        Chain((ScalerStage(),), classifier),
        make_classification_problem(500, n_classes),
        make_classification_problem(2000, n_classes, 1),
    )

    def accuracy(labels: np.ndarray, truth: np.ndarray) -> float:
        chances = chain.probabilities(
            fit_chain_state(chain, x, labels), held_out.x, n_classes
        )
        np.testing.assert_allclose(chances.sum(axis=1), 1)
        return (chances.argmax(axis=1) == truth).mean()

    assert accuracy(y, held_out.y) > 0.7
    assert accuracy(y[::-1], held_out.y[::-1]) < 1 / n_classes + 0.06


@pytest.mark.parametrize("booster", CLASSIFIERS[:2], ids=repr)
def test_three_class_boosting_predicts_what_a_plain_loop_predicts(booster):
    """SAMME.R all but ignores a side that lacks a class, so its accuracy here is no yardstick; its steps are."""
    (x, y), unseen = (
        make_classification_problem(500, 3),
        make_classification_problem(2000, 3, 1).x,
    )
    cuts = [
        (f, (a + b) / 2)
        for f, values in enumerate(map(np.unique, x.T))
        for a, b in zip(values, values[1:])
    ]
    weights, scores, coding = np.ones(len(y)), 0, np.where(np.eye(3)[y], 1, -0.5)
    for _ in range(booster.rounds):
        weights /= weights.sum()
        feature, threshold = min(
            cuts,
            key=lambda cut: compute_gini_impurity(y, weights, x[:, cut[0]] <= cut[1]),
        )
        side = (x[:, feature] > threshold).astype(int)
        sums = np.array(
            [np.bincount(y[side == s], weights[side == s], 3) for s in (0, 1)]
        )
        logs = np.log(np.maximum(sums / sums.sum(axis=1, keepdims=True), 2**-52))
        weights *= np.exp(-booster.rate * 2 / 3 * (coding * logs[side]).sum(axis=1))
        scores = scores + logs[(unseen[:, feature] > threshold).astype(int)]
    chances = booster.probabilities(booster.fit([TrainingSet(x, y)])[0], unseen)
    np.testing.assert_array_equal(chances.argmax(axis=1), scores.argmax(axis=1))


@pytest.mark.parametrize("classifier", CLASSIFIERS, ids=repr)
def test_degenerate_training_sets(classifier):
    chain = Chain((ScalerStage(), SelectKBestStage(3)), classifier)
    x = make_classification_problem(30, 2).x
    assert (
        chain.probabilities(fit_chain_state(chain, x[:1], np.array([2])), x, 3)
        == [0, 0, 1]
    ).all()
    no_split = chain.probabilities(
        fit_chain_state(chain, np.ones((30, 6)), np.array([0] * 5 + [2] * 25)),
        np.ones((1, 6)),
        3,
    )
    assert no_split.argmax() == 2 and no_split[0, 1] == 0


@pytest.mark.parametrize(("n_classes", "rate"), [(2, 1.0), (3, 1.5)])
def test_every_stump_is_the_best_split_under_the_published_weight_update(
    n_classes, rate
):
    x, y = make_classification_problem(80, n_classes)
    [state] = BoostedStumps(12, rate).fit([TrainingSet(x, y)])
    weights = np.ones(len(y))
    coding = np.where(np.eye(n_classes)[y], 1, -1 / (n_classes - 1))
    assert len(state["feature"]) == 12
    for feature, threshold, shares in zip(
        state["feature"], state["threshold"], state["shares"]
    ):
        weights /= weights.sum()
        goes_left = x[:, feature] <= threshold
        assert compute_gini_impurity(y, weights, goes_left) == pytest.approx(
            find_min_impurity(x, y, weights), abs=1e-12
        )
        for side, side_shares in zip((goes_left, ~goes_left), shares):
            assert side_shares == pytest.approx(
                np.bincount(y[side], weights[side], n_classes) / weights[side].sum()
            )
        logs = np.log(np.maximum(shares, 2**-52))[(~goes_left).astype(int)]
        weights *= np.exp(
            -rate * (n_classes - 1) / n_classes * (coding * logs).sum(axis=1)
        )


@pytest.mark.parametrize("n_classes", [2, 3, 4])
def test_the_best_cut_is_found_when_a_long_series_is_searched_a_few_features_at_a_time(
    n_classes,
):
    random = np.random.default_rng(n_classes)
    x = random.integers(12, size=(6000, 11)).astype(float)
    y = random.integers(n_classes, size=6000)
    cuts = ExactSplitter(x, y)
    for weights in random.dirichlet(np.ones(len(y)), 5):
        found = compute_gini_impurity(y, weights, ~cuts.goes_right(cuts.best(weights)))
        assert found == pytest.approx(find_min_impurity(x, y, weights), abs=1e-12)


def test_boosting_stops_after_a_perfect_stump_while_its_batch_goes_on():
    x, y = make_classification_problem(200, 3)
    problems = [TrainingSet(x, (x[:, 1] > 0).astype(int)), TrainingSet(x[:, 2:], y)]
    together = BoostedStumps(4).fit(problems)
    alone = [BoostedStumps(4).fit([problem])[0] for problem in problems]
    assert [len(state["feature"]) for state in together] == [1, 4]
    for batched, single in zip(together, alone):
        for name in single:
            np.testing.assert_allclose(batched[name], single[name], atol=1e-9)


def test_a_tree_takes_the_best_split_of_its_bootstrap_sample():
    x, y = make_classification_problem(60, 3)
    [state] = RandomForest(1, max_depth=1, seed=5).fit([TrainingSet(x[:, 2:3], y)])
    drawn = np.random.default_rng(5).integers(60, size=60)
    x = x[drawn, 2:3]
    y = y[drawn]
    weights = np.ones(60)
    goes_left = x[:, 0] <= state["threshold"][0]
    assert compute_gini_impurity(y, weights, goes_left) == pytest.approx(
        find_min_impurity(x, y, weights)
    )
    assert len(state["shares"]) == 3
    assert state["shares"][1] == pytest.approx(
        np.bincount(y[goes_left], minlength=3) / goes_left.sum()
    )


def test_shorter_boosted_candidates_equal_their_own_fits():
    x, y = make_classification_problem(200, 2)
    chains = Search(
        Chain((SelectKBestStage(),), BoostedStumps()),
        {"select__k": [2, 5], "model__rounds": [3, 9]},
    ).candidates
    for chain, shared in zip(
        chains, fit_chains(x, {"y": y}, [(chain, "y") for chain in chains])
    ):
        np.testing.assert_array_equal(
            *(
                chain.probabilities(s, x, 2)
                for s in (shared.state, fit_chain_state(chain, x, y))
            )
        )


def test_impossible_chains_fit_to_nothing():
    x, y = make_classification_problem(50, 2)
    assert (
        fit_chain_state(
            Chain((PCAStage(3), SelectKBestStage(4)), BoostedStumps()), x, y
        )
        is None
    )
    assert fit_chain_state(Chain((PCAStage(5),), BoostedStumps()), x[:4], y[:4]) is None


def test_chains_are_rebuilt_from_their_description_and_reject_unknown_settings():
    chain = Chain(
        (ScalerStage(), PCAStage(None), SelectKBestStage(7)),
        Perceptron(activation="tanh"),
    )
    assert Chain.from_saved("MLP", chain.stage_names, chain.params) == chain
    with pytest.raises(ValueError, match="model__depth"):
        chain.with_settings({"model__depth": 3})


def test_searches_cover_every_combination():
    grids = {
        BoostedStumps(): {"pca__components": [2, 3], "model__rate": [1, 1.5]},
        RandomForest(): {},
    }
    searches = build_searches(
        [FoldScheme(3), FoldScheme(5, 10)],
        [[ScalerStage()], [ScalerStage(), PCAStage()]],
        grids,
    )
    assert [len(search.candidates) for search in searches] == [2, 1, 4, 1] * 2


@pytest.mark.parametrize("n_classes", [2, 3, 5])
@pytest.mark.parametrize("rate", [1.0, 8.0])
def test_ruling_out_blocks_weighs_few_cuts_and_gives_the_very_same_stumps(
    n_classes, rate, monkeypatch
):
    random = np.random.default_rng(n_classes)
    walks = random.normal(size=(1001, 12)).cumsum(axis=0)
    # Mirrored and rounded columns make cuts that tie.
    x = np.hstack([walks, -walks[:, :3], walks.round(), random.normal(size=(1001, 6))])
    problem = TrainingSet(x, random.integers(n_classes, size=len(x)))
    weighed = []
    falls = cuts_module._falls
    monkeypatch.setattr(
        cuts_module,
        "_falls",
        lambda *given: weighed.append(len(given[2])) or falls(*given),
    )
    [pruned] = BoostedStumps(120, rate).fit([problem])
    n_weighed = sum(weighed)
    monkeypatch.setattr(cuts_module, "_FEW_VALUES", x.size, raising=False)
    [plain] = BoostedStumps(120, rate).fit([problem])
    np.testing.assert_equal(pruned, plain)
    assert rate > 1 or n_weighed < (sum(weighed) - n_weighed) / 4


def test_adam_steps_all_layers_as_one_array_exactly_as_it_would_each_alone():
    random = np.random.default_rng(0)
    shapes = {"wide": (4, 3), "bias": (4, 1), "deep": (2, 2, 5)}

    def drawn() -> dict:
        return {
            name: random.normal(size=shape).astype(np.float32)
            for name, shape in shapes.items()
        }

    together = drawn()
    alone = {name: {name: value.copy()} for name, value in together.items()}
    joint = Adam(together, 0.1)
    separate = {name: Adam(own, 0.1) for name, own in alone.items()}
    for gradients in (drawn() for _ in range(20)):
        joint.step(dict(reversed(gradients.items())))
        for name, optimiser in separate.items():
            optimiser.step({name: gradients[name]})
    np.testing.assert_equal(together, {name: own[name] for name, own in alone.items()})
    assert (
        together["wide"].base
        is together["bias"].base
        is together["deep"].base
        is not None
    )
