"""rxledger: pharmacy-claims analytics on Spark.

The library turns pharmacy claims, claim reversals and a pharmacy directory into
reports: per pharmacy and drug fill metrics, the cheapest chains per drug, the most
often prescribed quantities per drug and a quarantine of invalid claims, plus the
data-quality, roll-up, incremental and streaming jobs built around them.

Every operator is a ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the scans and picks
join strategies; only the sinks and the job functions in ``rxledger.plans`` and
``rxledger.streaming`` run actions.
"""

__version__ = "0.1.0"
