"""tasador: Spark jobs for classified used-car adverts.

The library turns landed web pages into typed advert records, ingests and
upserts them incrementally (batch or Structured Streaming), cleans and imputes
messy fields, fuzzy-matches adverts to a vehicle catalog, profiles the result
and checks whether dealer and private prices can be compared fairly.

Layout:

* ``sources``   reading and writing tables with declared schemas
* ``functions`` ``Column -> Column`` expressions (parsing, text keys, flags)
* ``operators`` ``DataFrame -> DataFrame`` building blocks (quantiles, dedup,
  upserts, fuzzy matching, HTML element tables, text models)
* ``plans``     named jobs over the advert tables, one function per job
* ``streaming`` incremental jobs built on Structured Streaming
"""

__version__ = "0.1.0"
