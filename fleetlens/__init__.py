"""fleetlens: car-sharing analytics on Spark.

Raw change records captured from an operational document store are typed
into staged tables, combined into intermediate tables, modelled as
dimensions and facts with every amount in euros, and reduced to business
marts (daily KPIs, customer value and lifecycle, support service levels,
promotion payback, incidents and fleet utilisation). Data checks run over
every layer and report violations without blocking the build.

Every table is a plain DataFrame function, so Catalyst plans each job end
to end; nothing is collected to the driver.
"""

from fleetlens.config import RunConfig, configure_session

__all__ = ["RunConfig", "configure_session"]
