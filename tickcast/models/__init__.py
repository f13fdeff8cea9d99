"""Forecast models.

Every model runs inside the grouped forecaster (:mod:`tickcast.operators.grouped`):
Spark deals the series over tasks, and each series has a model of its own.
:mod:`tickcast.models.named` lists them by the names that run settings accept.
"""
