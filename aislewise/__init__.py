"""aislewise: in-store retail analytics on Spark.

Shopper phones ping rack beacons and tills send checkouts.  This package turns
those feeds into footfall, sales, visitor, dwell-time, conversion and allergy
tables.  Every operator is a ``DataFrame -> DataFrame`` transformation built
from native Spark expressions; ``aislewise.plans`` wires them into jobs over a
folder of tables and ``aislewise.streaming`` keeps results current with
Structured Streaming.
"""

__version__ = "0.1.0"
