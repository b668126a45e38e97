"""footfall: anonymous in-store journey analytics on Spark.

Detections (entry, linger and exit sightings of a person in a store zone, with
only a coarse demographic bucket and no person id) are cleaned, stitched into
journeys, aggregated into weekly metrics per store, scanned for insights, turned
into report prompts, and used to audit written reports.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver. Scope columns (``by``, default ``("store_id",)``) are
carried through every grouping, window and join so one job serves many stores.
"""

from footfall.params import InsightParams, QualityParams, StitchParams, SweepParams

__all__ = ["InsightParams", "QualityParams", "StitchParams", "SweepParams"]
