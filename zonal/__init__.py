"""Zone-level facility indicators on Spark.

The library measures how facilities (health centres, schools, housing,
social centres) are spread over the zones of a city: it decodes point
layers and zone polygons, merges multi-part zones, assigns every point to
the zone that contains it with a grid-indexed spatial join, attaches census
population by cleaned zone name and derives counts, breakdowns, rates,
rankings and map-ready layers.

Subpackages:

* ``functions`` -- Column-to-Column helpers (names, numbers, geometry, CRS).
* ``sources``   -- readers and writers (tables, GeoJSON, census cells, GeoParquet).
* ``operators`` -- DataFrame-to-DataFrame building blocks (dissolve, spatial
  join, counts, pivots, rankings).
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- file-stream ingest and continuously updated counts.
"""

import sys

from pyspark import cloudpickle

# Python helpers run inside Spark tasks; shipping them by value means the
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
