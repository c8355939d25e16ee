"""Clinical-operations analytics on Spark.

Reports, rule-checked bulk writes, change auditing and streaming rules over
people, patients, staff, care units, procedures, encounters and duty rosters,
all expressed as DataFrame plans that scale with the data.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
