"""cuespark: Spark jobs for subtitle and speech-media corpora.

The package turns a media library listing, subtitle deliveries, voice-activity
frames, extracted PCM audio, video stills, flashcard asset listings and
translation service replies into a vocabulary index, condensed audio,
flashcard decks and quality reports.  Every job is a plain function over
DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"

# Functions of this package run inside Python workers (Arrow-batched model
# calls, file writers, streaming state).  Shipping them by value means the
# workers need not have the package installed or on their path.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
