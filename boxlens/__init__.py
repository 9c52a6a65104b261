"""boxlens: Spark jobs for set-top-box playback telemetry.

The package turns positional report lines into a typed telemetry table,
profiles it (sentinel-aware numeric summaries, category counts, busiest
devices), builds and fits a soft clustering of devices by their categorical
attributes, and keeps derived tables current from streams of new lines.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's native expressions; only the sinks and the job functions in
``boxlens.plans`` trigger actions.
"""

__all__ = ["layout", "session"]
