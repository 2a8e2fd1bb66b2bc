"""Operators that prepare a text corpus for training language models.

The functions that run on executors are sent along with each job, so the
package has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
