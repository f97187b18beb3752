"""dealflow: Spark jobs for an affiliate-link catalog, its redirect service and a deals site's
page tracking.

The package is organised as:

* ``sources``   - table schemas, readers, filtered scans and snapshot publishing;
* ``functions`` - Column-expression builders (link policies, URL parts, text, time, numbers);
* ``operators`` - DataFrame -> DataFrame transformations, one per unit of work;
* ``plans``     - end-to-end jobs of ``(spark, base_dir, **params)`` that read tables and publish;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from dealflow.config import AffiliateSettings, DEFAULT_AS_OF, LOCAL_ZONE, NETWORKS

__all__ = ["AffiliateSettings", "DEFAULT_AS_OF", "LOCAL_ZONE", "NETWORKS"]
