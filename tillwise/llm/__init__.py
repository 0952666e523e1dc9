"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package. Its code is pickled by value with each
task, so executors need the ``llm`` extra's third-party dependencies, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
