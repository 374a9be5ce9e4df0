"""Test suite for talkdex."""

import sys

from pyspark import cloudpickle

# Fake fetchers and recognizers run in Python workers, which may not be able to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
