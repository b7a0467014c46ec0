"""custodia: Spark jobs that move sensitive insurance and drug-safety records
from a raw zone to a processed zone.

The package is organised by role:

* ``functions``  - column expressions (masking, casts, flags, key parsing).
* ``sources``    - readers for tables, JSON feeds, JDBC and zone listings.
* ``sinks``      - writers for snapshots, processed datasets, JSON and manifests.
* ``operators``  - DataFrame -> DataFrame operators (versions, loading,
  constraints, transforms, summaries, validation, audit queries).
* ``plans``      - end-to-end jobs over a folder of source tables.
* ``streaming``  - Structured Streaming forms of the arrival chain.
"""

__version__ = "0.1.0"
