"""mailsift: text analytics and incremental classification of mail on Spark.

Functions of this package that run inside Python tasks (``mapInPandas``,
``applyInPandas``, Python data sources) are shipped with each task by value, so
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
