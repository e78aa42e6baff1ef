"""invkit: Spark jobs for a cloud-resource inventory.

Landed CSV exports are validated, profiled and loaded into a raw layer; a daily
rebuild cleans raw into a trusted layer (bad rows go to dead letters) and counts
resources per group and type into a business table. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""
