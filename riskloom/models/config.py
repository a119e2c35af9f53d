"""Load model trees from JSON configuration.

The file maps node ids to the fields of a ``Node``. A learner or fold strategy is an object with a
``kind`` and any of the parameters that kind accepts::

    {
      "0": {"children": [1, 2]},
      "1": {"source": "components",
            "learner": {"kind": "neural_net", "seed": 7},
            "folds": {"kind": "shuffled", "n_folds": 4, "seed": 7, "stratified": true}},
      "2": {"source": "listed_features",
            "learner": {"kind": "boosted_trees", "seed": 7, "max_depth": 6},
            "folds": {"kind": "balanced_weeks", "n_folds": 5}}
    }
"""

import json
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from riskloom.models.learners import (
    BoostedTrees,
    HistogramBooster,
    HistogramForest,
    Logistic,
    NeuralNet,
    EarlyStoppingBooster,
    RandomForest,
)
from riskloom.models.stacking import ModelTree, Node, check_tree
from riskloom.operators.folds import (
    BalancedWeekFolds,
    RoundRobinWeekFolds,
    ShuffledFolds,
)

_CLASS_REGISTRY = {
    "learner": {
        "boosted_trees": BoostedTrees,
        "histogram_booster": HistogramBooster,
        "patient_booster": EarlyStoppingBooster,
        "random_forest": RandomForest,
        "histogram_forest": HistogramForest,
        "neural_net": NeuralNet,
        "logistic": Logistic,
    },
    "folds": {
        "shuffled": ShuffledFolds,
        "balanced_weeks": BalancedWeekFolds,
        "rotating_weeks": RoundRobinWeekFolds,
    },
}


def load_tree(path: str) -> ModelTree:
    """Load and validate a model tree from a JSON file."""
    return parse_model_tree(json.loads(Path(path).read_text(encoding="utf-8")))


def parse_model_tree(config: Mapping[str, Mapping[str, Any]]) -> ModelTree:
    """Build and validate a model tree from a config mapping."""
    tree = {}
    for node_id, fields in config.items():
        try:
            tree[int(node_id)] = Node(
                **{name: _parse_field(name, fields[name]) for name in fields}
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError(
                f"node {node_id} of the model tree is malformed: {error}"
            ) from error
    check_tree(tree)
    return tree


def _parse_field(name: str, value: Any) -> Any:
    if name in _CLASS_REGISTRY:
        params = dict(value)
        return _CLASS_REGISTRY[name][params.pop("kind")](**params)
    return tuple(value) if name == "children" else value
