"""voltwatch: electricity service-continuity analytics on Spark.

The library cleans the public inputs of a continuity study (regulator
indicator deliveries, a set-to-municipality crosswalk, census population
workbooks and hourly weather-station files), joins them into one enriched
table and answers where interruptions are longest or most frequent and how
that relates to rainfall and town size.

Every operator is a ``DataFrame -> DataFrame`` transform or a ``Column``
expression, so the same code runs on raw files and on stored tables.
"""

from voltwatch.config import StudyParams

__all__ = ["StudyParams"]
