"""Anomaly detection for payment-card transactions, on Spark tables and streams."""

import sys

from pyspark import cloudpickle

from cardwatch.config import InjectionConfig, RuleConfig

__all__ = ["InjectionConfig", "RuleConfig"]

# Pickle the few Python helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
