"""Layered incentive settings on Spark.

Clients and their plans carry sparse setting overrides at four levels. This
package validates bulk change sheets, resolves each setting's effective value
through its inheritance chain, turns a sheet into a build (an auditable change
set), deploys or rolls a build back with drift detection, and reports the
settings in effect at every live scope. Every step is a DataFrame plan.
"""

from strata.sources.tables import Tables

__all__ = ["Tables"]
