"""The forecast models that a run can name."""

from __future__ import annotations

from tickcast.models.arima import ArimaModel
from tickcast.models.ensembles import (AdaBoost, ChosenForest, DecisionTree, ExtraTrees, gradient_boosting,
                                       regularised_boosting, standard_stacking, standard_voting)
from tickcast.models.linear import PolyRidgeModel, RidgeModel
from tickcast.models.network import MLPRegressor
from tickcast.models.support_vectors import ChosenSupportVectors
from tickcast.operators.grouped import Forecaster

SEED = 21
#: ARIMA orders go up to the largest horizon that runs use.
LARGEST_ORDER = 30

FORECASTERS = {
    "ridge": Forecaster(lambda: RidgeModel(2.0)),
    "poly_ridge": Forecaster(lambda: PolyRidgeModel(1e-5)),
    "decision_tree": Forecaster(DecisionTree),
    "random_forest": Forecaster(lambda: ChosenForest(SEED), continued=True),
    "extra_trees": Forecaster(lambda: ExtraTrees(SEED)),
    "adaboost": Forecaster(lambda: AdaBoost(SEED)),
    "gradient_boost": Forecaster(lambda: gradient_boosting()),
    "regularised_boost": Forecaster(lambda: regularised_boosting(), continued=True),
    "svr": Forecaster(lambda: ChosenSupportVectors()),
    "voting": Forecaster(lambda: standard_voting(SEED)),
    "stacking": Forecaster(lambda: standard_stacking(SEED)),
    "mlp": Forecaster(lambda seed: MLPRegressor(learning_rate=1e-4, seed=seed), level=True, continued=True),
    "arima": Forecaster(lambda: ArimaModel(LARGEST_ORDER), direct=True),
}
