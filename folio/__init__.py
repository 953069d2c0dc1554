"""folio: text analytics, document similarity and author-graph analysis of book corpora on Spark.

The package is a set of plain functions over DataFrames:

* ``folio.sources``    reads the archive of whole book files and the incoming line feed;
* ``folio.functions``  column expressions for cleaning, tokenizing and header parsing;
* ``folio.operators``  frequency, TF-IDF, similarity, metadata and graph operators;
* ``folio.plans``      end-to-end jobs that read a folder of tables and return or write results;
* ``folio.streaming``  Structured Streaming versions of the ingestion and feed jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
