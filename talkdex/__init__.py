"""Talkdex provides full-text search over the spoken content of audio shows, built on Spark.

It polls RSS and Atom feeds into an episode catalog, downloads and transcribes the audio, indexes
the transcripts, and runs search queries and reports.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
