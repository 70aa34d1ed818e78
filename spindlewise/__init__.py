"""spindlewise: Spark jobs for drilling-machine telemetry.

Raw controller tag readings are decoded into typed readings, then turned
into production cycles, counter increases, downtime segments, half-hour
utilization and a current fleet snapshot, with data-quality checks and
table utilities around them.  Everything is expressed with the DataFrame
API so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
