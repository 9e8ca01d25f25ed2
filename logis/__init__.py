"""Housing-affordability analytics on Spark.

Turns a raw register of property transactions into clean single-dwelling
sales, aggregates price per square metre by commune, joins commune income
and ranks communes by the floor area one year of median income buys.
Everything is expressed with DataFrame operations so that Catalyst plans it
and the work scales with the cluster.
"""

from logis.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
