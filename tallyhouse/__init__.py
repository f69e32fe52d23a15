"""Meal-voucher payroll and fiscal-invoice analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python task functions (file decoding, workbook writing, delivery) by value, so
# executors need only pyarrow and no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
