"""Defaults shared by several jobs. Each can be overridden through a job parameter."""

from riskloom.operators.scores import Adjustment

# External scorers: the one used for the score file, the blend inputs, and the adjustment gate.
MAIN_SCORER = "alpha"
BLENDED_SCORERS = ("alpha", "beta", "gamma")
GATE_SCORER = "gate"

DEFAULT_ADJUSTMENT = Adjustment(threshold=0.97701, decrease=0.07201, floor=0.0001)

# Parameter grid for comparing score adjustments.
ADJUSTMENT_THRESHOLDS = (0.96851, 0.97701, 0.97711)
ADJUSTMENT_DECREASES = (0.07185, 0.07201, 0.07214)
ADJUSTMENT_FLOORS = (0.0001, 0.00001)

N_FOLDS = 5
FOLD_SEED = 324
N_TOP_FEATURES = 200
